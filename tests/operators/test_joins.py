"""Tests that lookups return the same rows with broadcast and salted joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fitwright.operators import joins
from fitwright.operators.prepare.encode import encode_ordinal
from tests.helpers import physical_plan, rows


@pytest.fixture
def skewed(spark):
    team_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN string(id % 100) END AS team"
    return spark.range(6000).selectExpr("id", team_expr)


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)


def test_small_lookup_uses_broadcast_join(skewed):
    plan = physical_plan(joins.attach(skewed, skewed.groupBy("team").count(), ["team"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_lookup_uses_salted_join_for_hot_and_null_keys(
    skewed, too_large_to_broadcast, many_slices
):
    counts_df = skewed.groupBy("team").count()
    joined_df = joins.attach(skewed, counts_df, ["team"])
    count_by_team = dict(counts_df.collect())
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert rows(joined_df) == [
        (row_id, team, count_by_team[team]) for row_id, team in rows(skewed)
    ]
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1500
    )


def test_ordinal_encoding_is_independent_of_join_strategy(
    skewed, too_large_to_broadcast
):
    team_names = sorted({team for _, team in rows(skewed)} - {None})
    expected = [
        (row_id, team and team_names.index(team) + 1) for row_id, team in rows(skewed)
    ]
    assert rows(encode_ordinal(skewed, ["team"])) == expected
