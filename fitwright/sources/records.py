"""Typed records for rule evaluation, with default values for unset fields."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fitwright.functions.columns import quoted
from fitwright.functions.numbers import FINITE_OR_NULL_SQL


class Field(NamedTuple):
    """A record field's name, SQL type and default value."""

    name: str
    type: str
    default: Any = None


def conform_to_schema(
    df: DataFrame,
    inputs: Sequence[Field],
    outputs: Sequence[Field] = (),
    record: str | None = None,
) -> DataFrame:
    """Add a typed column for each declared field.

    Inputs are read from the struct column `record`, or from top-level columns, and fall back to their
    default when missing, null or non-finite. Outputs are always initialized to their default.
    """
    source_names = (df.schema[record].dataType if record else df.schema).names
    columns = {
        field.name: lit(field.default).cast(field.type) for field in (*inputs, *outputs)
    }
    for name, data_type, _ in inputs:
        if name in source_names:
            source_sql = f"{quoted(record)}.{quoted(name)}" if record else quoted(name)
            value_sql = (
                FINITE_OR_NULL_SQL.format(x=source_sql)
                if data_type == "double"
                else f"cast({source_sql} AS {data_type})"
            )
            columns[name] = coalesce(expr(value_sql), columns[name])
    return df.withColumns(columns)
