"""Tests for aggregating over rows packed into cached matrix blocks."""

import numpy as np

from fitwright.operators import blocks
from fitwright.operators.blocks import cached_blocks


def test_blocks_have_bounded_size_and_are_recomputed_after_unpersist(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 1000)
    df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", "array(1D, 2D) AS vector"
    )

    def summarise_block(matrix: np.ndarray) -> list:
        return [(len(matrix), *matrix.sum(axis=0))]

    with cached_blocks(df) as cached:
        summaries = cached.fold(summarise_block, list.__add__)
        cached.table.unpersist(blocking=True)
        assert cached.fold(summarise_block, list.__add__) == summaries
    assert np.sum(summaries, axis=0).tolist() == [
        200_000,
        sum(range(200_000)),
        200_000,
        400_000,
    ]
    assert max(row_count for row_count, *_ in summaries) <= 10_000


def test_groups_are_not_split_across_blocks(spark):
    df = spark.range(0, 45_000, numPartitions=1).selectExpr(
        "id DIV 900 AS shard", "array_repeat(1D, 60) AS inputs"
    )
    with cached_blocks(df, 1, grouped=True) as cached:
        group_sizes = cached.fold(
            lambda matrix: [np.unique_counts(matrix[:, 0]).counts], list.__add__
        )
    assert len(group_sizes) > 1 and np.concatenate(group_sizes).tolist() == [900] * 50
