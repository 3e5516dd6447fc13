import random
from collections import Counter

import numpy as np
import pytest

from fitwright.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from fitwright.sources.tables import small_table
from tests.helpers import to_indexed_pandas, rows

SCHEMA = "doc_id bigint, text string, source string"


def make_weights_df(spark, weights):
    return small_table(spark, weights.items(), "source string, weight double")


def reference_targets(sizes, weights, volume, max_epochs):
    targets, budget = {}, volume * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in unassigned
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in unassigned}
    return targets


def test_assigns_weights_cyclically_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\U0001f3e0", "B", "", "￮", "b"]
    actual = assign_cyclic_weights(
        small_table(spark, zip(sources), "source string"), (5, 2, 1)
    ).collect()
    assert dict(actual) == {"": 5, "B": 2, "b": 1, "￮": 5, "\U0001f3e0": 2, None: 1}


def test_sources_approximate_targets_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(12)
    weights = {"hot": 3.0, "a": 5.0, "b": 2.0, "c": 1.0, "d": 0.3, "e": 1.5}
    sources = ["hot"] * 900 + list("abcde") * 150
    records = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1.2)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = small_table(spark, records, SCHEMA)
    plan = to_indexed_pandas(
        plan_mix(docs_df, make_weights_df(spark, weights)), "doc_id"
    )
    assert plan["size"].tolist() == [len(text) // 2 for _, text, _ in records]
    targets = reference_targets(
        plan.groupby("source")["size"].sum().to_dict(), weights, 1.5, 2
    )
    for source, group in plan.groupby("source"):
        epochs = targets[source] / group["size"].sum()
        np.testing.assert_allclose(
            group[["target", "source_size"]],
            [[targets[source], group["size"].sum()]] * len(group),
        )
        assert set(group.copies) <= {np.floor(epochs), np.ceil(epochs)}
        assert group["size"] @ group.copies == pytest.approx(targets[source], rel=0.02)
    repartitioned_plan = to_indexed_pandas(
        plan_mix(docs_df.repartition(5, "text"), make_weights_df(spark, weights)),
        "doc_id",
    )
    assert repartitioned_plan.copies.equals(plan.copies)


def test_sample_has_fixed_size_and_is_length_weighted_within_stratum(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat('w ', 65 + 11 * (id % 2)) AS text", "'s' AS source"
    )
    plans = (
        plan_mix(
            docs_df, make_weights_df(spark, {"s": 1.0}), volume=0.5, seed=seed
        ).drop("text")
        for seed in (1, 2)
    )
    first, second = (to_indexed_pandas(plan, "doc_id") for plan in plans)
    assert first.copies.sum() == second.copies.sum() and not first.copies.equals(
        second.copies
    )
    short_rate, long_rate = first.groupby("size").copies.mean()
    assert long_rate / short_rate == pytest.approx(76 / 65, rel=0.03)


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    records = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "w " * 100_000, None),
        (2, None, None),
    ]
    records += [(3, "", "no words"), (4, "c", "no weight")]
    docs_df = small_table(spark, records, SCHEMA).selectExpr(
        "*", "'old' AS size", "int(NULL) AS row", "7 AS copies"
    )
    weights_df = make_weights_df(spark, {None: 1.0, "no words": 1.0, "absent": 9.0})
    expected = [(*record, "old", None, 7) for record in records[:4]] * 2
    assert Counter(rows(mix_sources(docs_df, weights_df, volume=3))) == Counter(
        expected
    )
    plan_df = (
        plan_mix(docs_df, weights_df, volume=3)
        .where("doc_id > 1")
        .drop("text", "source", "row")
    )
    assert rows(plan_df) == [
        (2, 0, 100_004, 200_008.0, 2),
        (3, 0, 0, 0.0, 0),
        (4, 1, 1, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = small_table(spark, [], SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []
