"""Small building blocks for column expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def double_sql(value: float | None) -> str:
    """Return a SQL literal for this exact double, or a null double for None."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text_sql(text: str) -> str:
    """Return a SQL literal for this exact string, hex-encoded so that quotes and escapes are safe."""
    return f"string(X'{text.encode().hex()}')"


def double(value: float | None) -> Column:
    """Return a literal column of type double, even when the value is None."""
    return expr(double_sql(value))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return sum(terms, lit(0))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The first matching condition applies."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def flag(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Return `true_value` or `false_value` depending on the condition, or null where the condition is null."""
    return when(condition, true_value).when(~condition, false_value)
