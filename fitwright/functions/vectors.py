"""Expressions over numeric vectors, stored as arrays or as one column per dimension."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, array_position, expr, size, when

from fitwright.functions.columns import ColumnOrName, as_column, double_sql, quoted
from fitwright.functions.numbers import round_to_class


def argmax(column: ColumnOrName) -> Column:
    """Return the 0-based index of the first maximum in an array."""
    values = as_column(column)
    return (array_position(values, array_max(values)) - 1).cast("int")


def argmin(column: ColumnOrName) -> Column:
    """Return the 0-based index of the first minimum in an array."""
    values = as_column(column)
    return (array_position(values, array_min(values)) - 1).cast("int")


def class_of(column: ColumnOrName) -> Column:
    """Decode a target or output vector to a class label: round a single value, or take the one-hot argmax."""
    values = as_column(column)
    return when(size(values) == 1, round_to_class(values[0])).otherwise(argmax(values))


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from each row to a fixed point."""
    diffs = [
        f"({quoted(name)} - {double_sql(coord)})"
        for name, coord in zip(columns, point, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs) or double_sql(0))


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], origin: Sequence[float]
) -> Column:
    """Return the sum of weight * (column - origin). Centring preserves precision for columns far from zero."""
    terms = (
        f"{double_sql(weight)} * ({quoted(name)} - {double_sql(offset)})"
        for name, weight, offset in zip(columns, weights, origin, strict=True)
    )
    return expr(" + ".join(terms) or double_sql(0))
