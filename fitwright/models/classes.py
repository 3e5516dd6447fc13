"""Helpers for class labels. Classes are stored in the model, so labels must have low cardinality."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count

from fitwright.functions.columns import as_column

MAX_CLASSES = 1000


def aggregate_by_class(df: DataFrame, label: str, *aggregates: Column) -> list[Row]:
    """Collect one row per non-null class with `label`, `n` and the aggregates, sorted by class."""
    grouped = df.where(as_column(label).isNotNull()).groupBy(
        as_column(label).alias("label")
    )
    summary_df = grouped.agg(count("*").alias("n"), *aggregates)
    rows = summary_df.orderBy("label").take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"{label!r} has over {MAX_CLASSES} values, too many to be a class label."
        )
    return rows


def distinct_classes(df: DataFrame, label: str) -> list:
    """Return the distinct non-null values of the label column in ascending order."""
    return [row.label for row in aggregate_by_class(df, label)]
