"""Nearest-centroid assignment of rows to known groups or classes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, expr, get, lit, sqrt

from fitwright.functions.columns import as_column, double_sql, quoted
from fitwright.functions.vectors import argmin, squared_distance
from fitwright.models.classes import aggregate_by_class
from fitwright.operators.frames import complete_numeric
from fitwright.operators.neighbours.joins import knn_join
from fitwright.sources.scratch import checkpoint

# Maximum number of centres inlined as literals in the query plan; above this, a k-NN join is used.
INLINED_CENTRES = 64


def compute_group_centres(
    df: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the mean of each column per group, using only rows where all columns are finite."""
    means = (avg(as_column(name)).alias(name) for name in columns)
    return complete_numeric(df, columns).groupBy(group).agg(*means)


def assign_nearest_centre(
    df: DataFrame, centres_df: DataFrame, group: str, columns: Sequence[str], key: str
) -> DataFrame:
    """Return `key`, the `nearest` group and its `distance` for each row where all columns are finite.

    Ties resolve to the group that sorts first. `nearest` and `distance` are null if there are no centres.
    """
    complete_df = complete_numeric(df, columns)
    centre_rows = (
        centres_df.orderBy(group).select(group, *columns).take(INLINED_CENTRES + 1)
    )
    if len(centre_rows) > INLINED_CENTRES:
        return _assign_nearest_by_knn_join(
            complete_df, checkpoint(centres_df), group, columns, key
        )
    group_names = lit([name for name, *_ in centre_rows]).cast(
        f"array<{dict(centres_df.dtypes)[group]}>"
    )
    distances = array(
        *(squared_distance(columns, centre) for _, *centre in centre_rows)
    )
    return complete_df.select(
        key, distances.cast("array<double>").alias("_distances")
    ).select(
        key,
        get(group_names, argmin("_distances")).alias("nearest"),
        sqrt(array_min("_distances")).alias("distance"),
    )


def _assign_nearest_by_knn_join(
    rows: DataFrame, centres_df: DataFrame, group: str, columns: Sequence[str], key: str
) -> DataFrame:
    distinct_centres_df = centres_df.groupBy(*columns).agg(F.min(group).alias(group))
    return (
        knn_join(rows, distinct_centres_df, columns, key, k=1, candidate_key=group)
        .groupBy(key)
        .agg(
            F.min("neighbour_id").alias("nearest"),
            expr("sqrt(min(squared_distance)) AS distance"),
        )
    )


def class_distances(
    df: DataFrame, vector: str, width: int, label: str, classes: int
) -> Column:
    """Return an array of squared distances from a row's vector to the centroids of classes 0, 1, ... in `df`.

    The distance to a class with no rows is infinite.
    """
    coordinates = [f"{quoted(vector)}[{index}]" for index in range(width)]
    centroid_agg = expr(
        f"array({', '.join(f'avg({value})' for value in coordinates)}) AS mean"
    )
    distances = [double_sql(math.inf)] * classes
    for row in aggregate_by_class(df, label, centroid_agg):
        diffs = (
            f"({value} - {double_sql(mean)})"
            for value, mean in zip(coordinates, row.mean)
        )
        distances[row.label] = " + ".join(f"{diff} * {diff}" for diff in diffs)
    return expr(f"array({', '.join(distances)})")
