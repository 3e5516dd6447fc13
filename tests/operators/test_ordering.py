"""Test partitioned ordered scans against plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit, spark_partition_id

from fitwright.operators.ordering import (
    select_head_and_tail,
    add_row_number,
    scan_in_order,
    add_successive_differences,
)
from fitwright.sources.tables import small_table
from tests.helpers import rows


@pytest.mark.parametrize("by", [[], ["team"]])
def test_scan_matches_window_functions(spark, by, any_group_size):
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS at",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN string(id % 50) END AS team",
        "id % 7 AS n",
        "if(id % 4 = 0, NULL, id) AS note",
    )
    window = Window.partitionBy(*by).orderBy("at")
    expected_df = df.select(
        "*",
        F.sum("n").over(window),
        F.sum("n").over(Window.partitionBy(*by)),
        lag("note").over(window),
    )
    scanned_df = scan_in_order(df, ["at"], by, sums=["n"], previous=["note"])
    assert rows(scanned_df) == rows(expected_df.toDF(*scanned_df.columns))


def test_skewed_group_is_spread_across_partitions(spark, many_slices):
    numbered_df = add_row_number(
        spark.range(8000).withColumn("team", lit("hot")), ["id"], ["team"]
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("position").alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] < 2000


def test_differences_are_absolute_avoid_overflow_and_propagate_nulls(spark):
    prices_df = small_table(
        spark, enumerate([2**31 - 1, -(2**31), None, 5, 3]), "at int, price int"
    )
    differences_df = add_successive_differences(prices_df, ["price"], ["at"]).drop(
        "price"
    )
    assert rows(differences_df) == list(enumerate([None, 2**32 - 1, None, None, 2]))


@pytest.mark.parametrize(
    ("n", "positions"),
    [(0, []), (3, [1, 2, 3]), (5, [1, 2, 4, 5]), (9, [1, 2, 4, 8, 9])],
)
def test_head_and_tail_return_each_position_once(spark, n, positions):
    assert rows(select_head_and_tail(spark.range(n), ["id"], 2, 2, also=[4])) == [
        (position, position - 1) for position in positions
    ]
