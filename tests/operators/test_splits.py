"""Test that splits are exact in size, deterministic, and independent of input order."""

import pytest
from pyspark.sql.functions import desc

from fitwright.operators.splits import (
    assign_folds,
    split_by_target,
    split_shuffled,
    split_stratified,
)
from tests.brute_force import quantile_bins
from tests.helpers import to_indexed_pandas, physical_plan, rows
from tests.plans.checks import assert_balanced_folds, assert_stratified


@pytest.fixture
def labelled(spark):
    label_expr = "CASE WHEN id = 0 THEN 'lone' WHEN id < 8 THEN 'few' WHEN id > 500 THEN 'hot' END AS label"
    return spark.range(200_000).selectExpr("id", label_expr)


def test_folds_are_balanced_for_tiny_huge_and_null_classes(labelled):
    folds_df = assign_folds(labelled, "label", "id", train_share=0.8)
    assert "Exchange" not in physical_plan(folds_df)
    result = to_indexed_pandas(folds_df, "id")
    assert_balanced_folds(result.label.fillna("none"), result.fold)


def test_split_depends_on_seed_but_not_row_order(labelled):
    small_df = labelled.where("id < 900")
    expected = rows(split_stratified(small_df, "label", "id"))
    assert (
        rows(
            split_stratified(small_df.orderBy(desc("id")).repartition(5), "label", "id")
        )
        == expected
    )
    assert rows(split_stratified(small_df, "label", "id", seed=1)) != expected


def test_numeric_target_is_stratified_by_quartile(spark):
    df = spark.range(203).selectExpr(
        "concat('key ', id) AS key", "greatest(id - 70, 0) AS target"
    )
    result = to_indexed_pandas(split_by_target(df, "target", "key"), "key")
    assert_stratified(quantile_bins(result.target, 4), result.in_train)


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, [(2, 1)]), (20, [(1, 13), (2, 7)]), (101, [(1, 65), (2, 36)])]
)
def test_shuffled_split_sizes_match_weights(spark, n, sizes):
    assert (
        rows(split_shuffled(spark.range(n), [0.65, 0.35], "id").groupBy("part").count())
        == sizes
    )
