"""Exact and approximate k-nearest-neighbour joins by Euclidean distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, row_number

from fitwright.functions.columns import as_column
from fitwright.operators.frames import complete_numeric
from fitwright.operators.joins import two_sided_salted_join, salted_join
from fitwright.operators.neighbours.forest import RandomProjectionForest
from fitwright.operators.neighbours.search import (
    POINT_KEY,
    DistinctPoints,
    deduplicate_points,
    prepare_search_rows,
    find_nearest_points,
    count_nearer_sql,
)
from fitwright.sources.scratch import checkpoint

_INTEGER_TYPES = {"tinyint", "smallint", "int"}


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int,
    candidate_key: str | None = None,
) -> DataFrame:
    """Join each query to its exact k nearest candidates, including all ties at the k-th distance.

    Returns the query's `key`, the candidate's key as `neighbour_id`, `squared_distance`, and
    `neighbour_rank` (1 plus the number of strictly nearer candidates). Rows with a missing value in
    any of `columns` are excluded. If all columns are integers of up to 32 bits, the squared
    distance is an exact bigint, or null on overflow.
    """
    point = array(*columns)
    query_rows = prepare_search_rows(
        complete_numeric(queries, columns), point, is_candidate=False
    )
    candidate_rows = prepare_search_rows(
        complete_numeric(candidates, columns), point, is_query=False
    )
    points = deduplicate_points(query_rows, candidate_rows)
    dtypes = {
        dtype
        for df in (queries, candidates)
        for name, dtype in df.dtypes
        if name in columns
    }
    nearest = (
        _find_nearest_integer_points(points, k)
        if dtypes <= _INTEGER_TYPES
        else find_nearest_points(points, k)
    )
    neighbours = _map_rows_to_points(candidate_rows, points, candidate_key or key).toDF(
        "neighbour_id", "other"
    )
    # Both sides can be skewed: a point may have many duplicates and be the neighbour of many queries.
    pairs = two_sided_salted_join(
        nearest, neighbours, ["neighbour_id"], (points.n_queries, points.most_copies)
    )
    return salted_join(
        _map_rows_to_points(query_rows, points, key),
        pairs,
        ["point_id"],
        "inner",
        points.most_copies,
    ).select(
        col("id").alias(key),
        col("other").alias("neighbour_id"),
        "squared_distance",
        expr("int(n_nearer + 1) AS neighbour_rank"),
    )


def _find_nearest_integer_points(points: DistinctPoints, k: int) -> DataFrame:
    """Find the nearest points with exact integer squared distances.

    Doubles represent a sum of squares exactly only up to 2^53. Beyond that, distances are recomputed as decimals.
    """
    if points.longest**2 < 2**53:
        return find_nearest_points(points, k).withColumn(
            "squared_distance", expr("bigint(squared_distance)")
        )
    decimal_points = points.table.select(
        "point_id", col("point").cast("array<decimal(10)>")
    )
    squared_distance_sql = "aggregate(zip_with(here, there, (a, b) -> a - b), cast(0 AS decimal(38)), (s, d) -> s + d * d)"
    nearest = checkpoint(
        find_nearest_points(points, k, tolerance=1e-12 * points.longest)
    )
    return (
        salted_join(
            nearest,
            decimal_points.toDF("neighbour_id", "there"),
            ["neighbour_id"],
            "inner",
            points.n_queries,
        )
        .join(decimal_points.toDF("point_id", "here").hint("merge"), "point_id")
        .withColumn("exact", expr(squared_distance_sql))
        .withColumn("n_nearer", expr(count_nearer_sql("exact")))
        .where(col("n_nearer") < k)
        .withColumn("squared_distance", col("exact").try_cast("bigint"))
    )


def find_approximate_neighbours(
    df: DataFrame,
    vector: str,
    key: str,
    k: int,
    forest: RandomProjectionForest = RandomProjectionForest(),
) -> DataFrame:
    """Find exactly k approximate nearest neighbours for each row, excluding itself, at a recall of `forest.recall`.

    Returns `key`, `neighbour_rank` (1-based, ordered by distance and then key), `neighbour_id` and the pair's
    exact `distance`. Intended for high-dimensional vectors, where an exact search would visit every cell.
    """
    search_rows = prepare_search_rows(df, as_column(vector))
    points = deduplicate_points(search_rows)
    row_to_point = _map_rows_to_points(search_rows, points, key)
    # Keep k + 1 rows per point because each row also matches itself. Ties go to the lowest keys, so
    # further duplicates can never be selected; Spark applies this limit before the shuffle.
    duplicate_rank = row_number().over(Window.partitionBy("point_id").orderBy("id"))
    lowest_keys = (
        row_to_point.withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .selectExpr("point_id AS neighbour_id", "id")
    )
    point_pairs = forest.nearest(points, k + 1).pairs
    nearest = (
        salted_join(
            point_pairs, lowest_keys, ["neighbour_id"], "inner", points.n_queries
        )
        .groupBy("point_id")
        .agg(
            expr(
                f"slice(sort_array(collect_list(struct(distance, id))), 1, {k + 1}) AS nearest"
            )
        )
    )
    neighbours_sql = f"slice(filter(nearest, other -> other.id != id), 1, {k})"
    return (
        salted_join(row_to_point, nearest, ["point_id"], "inner", points.most_copies)
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (position, other)")
        .select(
            col("id").alias(key),
            expr("position + 1 AS neighbour_rank"),
            expr("other.id AS neighbour_id"),
            "other.distance",
        )
    )


def _map_rows_to_points(
    search_rows: DataFrame, points: DistinctPoints, key: str
) -> DataFrame:
    """Return each row's `point_id` and its key, aliased as `id`."""
    keyed_rows = search_rows.select(*POINT_KEY, col("row")[key].alias("id"))
    row_to_point = salted_join(
        keyed_rows,
        points.table.select(*POINT_KEY, "point_id"),
        POINT_KEY,
        "inner",
        points.most_copies,
    )
    return checkpoint(row_to_point.select("point_id", "id"))
