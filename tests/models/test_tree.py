"""Tests that decision trees are identical whether nodes are split across partitions or within a single task."""

import tracemalloc
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fitwright.models.tree import growth
from fitwright.models.tree.fitting import tree_fit
from fitwright.models.tree.model import DecisionTree
from fitwright.models.tree.nodes import GrowthLimits, Node
from fitwright.models.tree.ranking import rank_splits
from fitwright.operators import joins
from fitwright.sources.tables import small_table
from tests import plain_tree
from tests.helpers import to_indexed_pandas, rows, to_spark_df

NUMERIC_FEATURES = ["smooth", "twin", "steps", "far_from_zero", "signed"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, n = np.random.default_rng(8), 3000
    smooth = rng.random(n)
    steps = rng.integers(0, 6, n)
    offset = rng.random(n)
    signed = rng.standard_cauchy(n).round(1)
    colour = rng.choice(["red", "it's", "", "blue", "grey"], n)
    latent_score = (
        3 * smooth
        - steps / 2
        + 2 * (offset > 0.6)
        + np.sign(signed)
        + 2 * np.isin(colour, ["red", "it's"])
    )
    columns = [smooth, 5 * smooth, steps, 1e9 + offset, signed]
    return pd.DataFrame(dict(zip(NUMERIC_FEATURES, columns))).assign(
        colour=colour, y=latent_score + rng.normal(size=n) > 2.5
    )


@pytest.fixture(params=["small nodes in tasks", "large nodes across partitions"])
def any_node_size(request, monkeypatch):
    if request.param.startswith("large"):
        monkeypatch.setattr(growth, "EXACT_ROWS", 40)
        monkeypatch.setattr(growth, "SUBTREE_ROWS", 150)


def assert_same_tree(tree: DecisionTree, expected: dict) -> None:
    def get_rules(split) -> list[tuple]:
        return (
            [(*split[:2], True), *(surrogate[:3] for surrogate in split.surrogates)]
            if split
            else []
        )

    actual = {
        node_id: (list(node.counts), get_rules(node.split))
        for node_id, node in tree.nodes.items()
    }
    assert actual == {
        node_id: (node.counts.tolist(), node.rules)
        for node_id, node in expected.items()
    }


def test_tree_matches_fully_grown_then_pruned_reference(spark, table, any_node_size):
    tree = tree_fit(to_spark_df(spark, table), "y", NUMERIC_FEATURES, cp=0.002)
    assert_same_tree(
        tree,
        plain_tree.prune(
            plain_tree.grow(table[NUMERIC_FEATURES].to_numpy(), table.y.to_numpy()),
            0.002,
        ),
    )
    assert len(tree.nodes) > 30


def test_subtree_growth_peak_memory_is_below_input_size():
    columns = np.random.default_rng(9).integers(500, size=(11, 100_000)).astype(float)
    columns[growth.LABEL] = columns[0] + columns[1] > 500
    root = Node(tuple(np.bincount(columns[growth.LABEL].astype(int)).tolist()))
    grower = growth.TreeGrower(
        [False] * 9, 2, Fraction(1, 100), GrowthLimits(), surrogates=False
    )
    tracemalloc.start()
    try:
        nodes = grower._grow_in_task(columns.T, {1: root}, grower.cp * root.errors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(nodes) > 10 and peak_bytes < columns.nbytes


def test_multiclass_tree_with_surrogates_matches_reference(
    spark, table, any_node_size, tmp_path
):
    rng = np.random.default_rng(17)
    class_names = np.array(["Zed", "ann", "bo", "é"])
    labels = (
        table.y.to_numpy()
        + 2 * (table.smooth + rng.normal(0, 0.1, len(table)) > 0.7).to_numpy()
    )
    features = table[NUMERIC_FEATURES].assign(
        twin=(rng.normal(0, 0.2, len(table)) - table.smooth).round(2)
    )
    features = features.mask(rng.random(features.shape) < 0.15)
    df = to_spark_df(spark, features.assign(name=class_names[labels]).reset_index())
    tree_fit(df, "name", NUMERIC_FEATURES, cp=0.004, surrogates=True).save(
        spark, str(tmp_path / "tree")
    )
    tree = DecisionTree.load(spark, str(tmp_path / "tree"))

    expected = plain_tree.prune(
        plain_tree.grow(features.to_numpy(), labels, surrogates=True), 0.004
    )
    assert_same_tree(tree, expected)
    assert {rule[2] for node in expected.values() for rule in node.rules[1:]} >= {False}
    scored_pdf = to_indexed_pandas(
        df.withColumns(
            {"predicted": tree.prediction(), "shares": tree.probabilities()}
        ),
        "index",
    )
    expected_probabilities = plain_tree.shares(expected, features.to_numpy())
    assert (
        scored_pdf.predicted.tolist()
        == class_names[expected_probabilities.argmax(axis=1)].tolist()
    )
    np.testing.assert_array_equal(np.stack(scored_pdf.shares), expected_probabilities)
    root = tree.node_table(spark, positive="ann").first()
    assert root.positive_share == root.class_shares["ann"] == np.mean(labels == 1)


def test_categorical_surrogates_route_missing_values_like_reference(
    spark, table, any_node_size, tmp_path
):
    rng = np.random.default_rng(18)
    categorical_cols = ["colour", "shade"]
    shade = table.colour + (
        8 * table.smooth + rng.normal(size=len(table))
    ).round().astype(str)
    features = (
        table[["smooth", "steps", "colour"]]
        .assign(shade=shade)
        .mask(rng.random((len(table), 4)) < 0.08)
    )
    df = to_spark_df(spark, features.assign(y=table.y).reset_index())
    limits = GrowthLimits(part_equal_levels=False)
    fitted = tree_fit(
        df, "y", ["smooth", "steps"], categorical_cols, 0.004, limits, surrogates=True
    )
    fitted.save(spark, str(tmp_path / "tree"))
    tree = DecisionTree.load(spark, str(tmp_path / "tree"))

    x = plain_tree.as_matrix(features, categorical_cols)
    expected = plain_tree.prune(
        plain_tree.grow(x, table.y.to_numpy(), [2, 3], True, part_equal_levels=False),
        0.004,
    )
    assert tree.nodes == fitted.nodes and tree.nodes.keys() == expected.keys()
    assert all(
        node.counts == tuple(expected[node_id].counts)
        for node_id, node in tree.nodes.items()
    )
    expected_paths = [
        f"{leaf:b}"[1:].replace("0", "L").replace("1", "R")
        for leaf in plain_tree.assign_leaves(expected, x)
    ]
    assert (
        to_indexed_pandas(df.withColumn("path", tree.path()), "index").path.tolist()
        == expected_paths
    )
    assert (
        sum(
            isinstance(rule[1], dict)
            for node in expected.values()
            for rule in node.rules
        )
        > 5
    )


def test_surrogate_falls_through_on_unseen_levels_and_sends_ties_to_larger_child(spark):
    records = (
        [(0.0, "a", "p", False)] * 10
        + [(1.0, "b", "q", True)] * 14
        + [(0.0, "tie", "q", False)] * 2
    )
    records += [(1.0, "tie", "q", True)] * 2
    schema = "x double, first string, second string, y boolean"
    tree = tree_fit(
        small_table(spark, records, schema),
        "y",
        ["x"],
        ["first", "second"],
        surrogates=True,
    )
    root = tree.node_table(spark).first()
    surrogates = [
        (rule.feature, rule.agreement, rule.left_texts, rule.right_texts)
        for rule in root.surrogates
    ]
    assert surrogates == [
        ("first", 26, ["a"], ["b", "tie"]),
        ("second", 26, ["p"], ["q"]),
    ]
    missing_x_df = small_table(
        spark,
        [(None, *levels, None) for levels in ("aq", "?p", "??", ("tie", "p"))],
        schema,
    )
    assert [row[0] for row in missing_x_df.select(tree.path()).collect()] == [
        "L",
        "L",
        "R",
        "R",
    ]


def test_levels_with_equal_class_proportions_can_be_kept_together(spark):
    records = [("a", False)] * 20 + [("b", False)] * 3 + [("c", True)] * 5
    df = small_table(spark, records, "name string, y boolean")
    split_tree, unsplit_tree = (
        tree_fit(
            df, "y", [], ["name"], limits=GrowthLimits(part_equal_levels=allow_split)
        )
        for allow_split in (True, False)
    )
    assert split_tree.condition(3) == "name in ('b', 'c')" and list(
        unsplit_tree.nodes
    ) == [1]
    assert df.select(unsplit_tree.path()).first()[0] == ""


def test_prediction_routes_missing_values_and_levels_like_training(
    spark, table, any_node_size
):
    dirty_pdf = table.assign(
        smooth=table.smooth.mask(table.index % 5 == 0),
        signed=table.signed.mask(table.index % 7 == 0, np.inf).mask(
            table.index % 7 == 1, -np.inf
        ),
        colour=table.colour.mask(table.index % 9 == 0),
    )
    df = to_spark_df(spark, dirty_pdf)
    tree = tree_fit(df, "y", ["smooth", "signed"], ["colour"], cp=0.003)
    leaf_counts_df = df.groupBy(tree.leaf_number().alias("leaf")).count()
    assert rows(leaf_counts_df) == sorted(
        (node_id, leaf.rows) for node_id, leaf in tree.leaves.items()
    )
    assert {node.split.feature for node in tree.nodes.values() if node.split} == {
        0,
        1,
        2,
    }


def test_categorical_split_uses_best_subset_of_levels(spark, table):
    def gini_gain(subset) -> float:
        children = table.y.groupby(table.colour.isin(subset))
        return 2 * (
            len(table) * table.y.var(ddof=0)
            - (children.size() * children.var(ddof=0)).sum()
        )

    best_gain = max(
        gini_gain(subset)
        for size in (1, 2)
        for subset in combinations(set(table.colour), size)
    )
    df = to_spark_df(spark, table)
    stump = tree_fit(
        df, "y", categories=["colour"], cp=0, limits=GrowthLimits(max_depth=1)
    )
    assert float(stump.nodes[1].split.gain) == pytest.approx(best_gain)
    assert stump.condition(3) == """colour in ("it's", 'red')"""
    assert rows(rank_splits(df, "y", categories=["colour"])) == [
        ("colour", 3000, pytest.approx(best_gain), None, 1)
    ]


def test_single_class_or_constant_feature_gives_single_leaf(spark):
    df = spark.range(100).selectExpr(
        "id", "1 AS same", "true AS always", "id < 50 AS half"
    )
    assert list(tree_fit(df, "always", ["id"]).nodes.values()) == [((0, 100), None)]
    assert list(tree_fit(df, "half", ["same"]).nodes.values()) == [((50, 50), None)]


def test_model_stores_only_referenced_levels_of_high_cardinality_feature(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(210_000).selectExpr(
        "concat('level ', id) AS name", "id % 10000 = 0 AS y"
    )
    tree = tree_fit(df, "y", categories=["name"])
    assert sorted(tree.levels.values()) == sorted(
        f"level {row_id}" for row_id in range(0, 210_000, 10_000)
    )
    assert df.where(tree.prediction() != df.y).isEmpty()
