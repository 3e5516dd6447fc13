import math

import numpy as np
import pytest

from fitwright.llm import nn_descent
from fitwright.llm.embedding_duplicates import embedding_duplicate_groups
from fitwright.llm.nn_descent import NNDescentSettings, build_threshold_graph
from fitwright.llm.stored import materialize
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import components

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (node, degree, component_ids[node], component_ids[node] == node)
        for node, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_finds_pairs_chains_exact_duplicates_and_cluster_larger_than_neighbour_lists(
    spark, as_if_large
):
    rng = np.random.default_rng(14)
    base_vectors = rng.standard_normal((300, 32))
    angles = 0.2 * np.arange(12)[:, None]
    groups = [
        base_vectors,
        base_vectors[:40] + rng.normal(0, 0.3, (40, 32)),
        base_vectors[50] + rng.normal(0, 0.1, (200, 32)),
        np.repeat(base_vectors[[0, 50, 60]], 50, axis=0),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
    ]
    matrix = rng.permutation(np.concatenate(groups))
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(matrix), SCHEMA), NNDescentSettings(seed_cell=64)
    )
    assert rows(result_df) == [(*row, 1.0) for row in brute_force_duplicates(matrix)]


def test_finds_entire_cluster_of_tight_cliques_in_one_attempt(spark):
    rng = np.random.default_rng(19)
    cliques = np.repeat(1 + rng.normal(0, 0.08, (15, 32)), 14, axis=0)
    matrix = np.vstack(
        [cliques + rng.normal(0, 0.001, cliques.shape), rng.standard_normal((300, 32))]
    )
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(matrix), SCHEMA), NNDescentSettings(attempts=1)
    )
    assert rows(result_df) == [(*row, 1.0) for row in brute_force_duplicates(matrix)]


def test_keeps_bridge_edge_between_dense_clusters_and_edge_to_outlier(spark):
    rng = np.random.default_rng(21)
    angles = np.array([*[0.0] * 150, *[0.7] * 150, 0.2, 0.5, 0.9, 1.2])[:, None]
    matrix = (
        np.cos(angles) * np.eye(16)[0]
        + np.sin(angles) * np.eye(16)[1]
        + rng.normal(0, 0.001, (304, 16))
    )
    expected = brute_force_duplicates(matrix)
    assert {row[2] for row in expected} == {0} and [
        row[1] for row in expected[300:]
    ] == [151, 151, 151, 1]
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(matrix), SCHEMA)
    )
    assert rows(result_df) == [(*row, 1.0) for row in expected]


def test_counts_degrees_in_large_cluster_without_materializing_all_edges(spark):
    rng = np.random.default_rng(22)
    matrix = rng.permutation(
        np.vstack([1 + rng.normal(0, 0.2, (1500, 32)), rng.standard_normal((3000, 32))])
    )
    nodes = small_table(
        spark, enumerate(matrix), "id bigint, vector array<double>"
    ).selectExpr("*", "1L AS copies")
    graph = build_threshold_graph(nodes, NNDescentSettings(attempts=1))
    expected = [
        (node, degree, degree)
        for node, degree, *_ in brute_force_duplicates(matrix)
        if degree
    ]
    assert rows(graph.counts.table) == expected
    assert graph.edges.count() < sum(row[1] for row in expected) / 20


def generate_similar_pairs(num_vectors, num_pairs, cosine):
    """Generate random vectors whose first and last `num_pairs` rows pair up at the given cosine similarity."""
    rng = np.random.default_rng(num_vectors)
    bases = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))[0]
    neighbours = bases @ [cosine, math.sqrt(1 - cosine**2)]
    return np.vstack(
        [
            bases[..., 0],
            rng.standard_normal((num_vectors - 2 * num_pairs, 64)),
            neighbours,
        ]
    )


def test_pairs_within_quantization_error_of_threshold_use_exact_vectors(spark):
    matrix = np.vstack(
        [
            generate_similar_pairs(200, 100, 0.95 + 1e-9),
            generate_similar_pairs(220, 100, 0.95 - 1e-9),
        ]
    )
    actual = rows(
        embedding_duplicate_groups(small_table(spark, enumerate(matrix), SCHEMA))
    )
    assert actual == [(*row, 1.0) for row in brute_force_duplicates(matrix)]
    assert [row[1] for row in actual] == [1] * 200 + [0] * 220


def test_clusters_just_below_threshold_merge_only_through_true_edge(spark):
    separation = math.acos(0.95) + 0.0004
    angles = np.array(
        [
            *[0.0] * 100,
            *[separation] * 100,
            *[2 * separation] * 100,
            0.0003,
            separation - 0.0003,
        ]
    )[:, None]
    noise = np.random.default_rng(24).normal(0, 1e-6, (302, 16))
    matrix = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1] + noise
    expected = brute_force_duplicates(matrix)
    assert {row[2] for row in expected} == {0, 200} and [
        row[1] for row in expected[300:]
    ] == [101, 101]
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(matrix), SCHEMA)
    )
    assert rows(result_df) == [(*row, 1.0) for row in expected]


def build_search(spark, matrix, settings=NNDescentSettings()):
    nodes = small_table(
        spark, enumerate(matrix), "id bigint, vector array<double>"
    ).selectExpr("*", "1L AS copies")
    return nn_descent._NNDescentSearch(materialize(nodes), settings)


def test_local_joins_recover_from_poor_seeding_and_recall_estimate_is_accurate(spark):
    rng = np.random.default_rng(15)
    matrix = (
        rng.standard_normal((1500, 4)) @ np.linalg.qr(rng.standard_normal((24, 4)))[0].T
    )
    settings = NNDescentSettings(
        seed_cell=32, seed_recall=0.7, target_recall=0.7, audit_probes=1500, attempts=1
    )
    actual = np.array(
        rows(
            embedding_duplicate_groups(
                small_table(spark, enumerate(matrix), SCHEMA), settings
            )
        )
    )
    true_degrees = np.array(brute_force_duplicates(matrix))[:, 1]
    recall = actual[:, 1].sum() / true_degrees.sum()
    assert (actual[:, 1] <= true_degrees).all() and recall > 0.97
    assert actual[0, 4] == pytest.approx(recall, abs=0.01)


def test_refinement_finds_pairs_missed_by_seeding_with_default_settings(spark):
    search = build_search(spark, generate_similar_pairs(4000, 500, 0.951))
    search.compare(search.hyperplane_cells(0))
    seeded = search.result()
    search.refine()
    refined = search.result()
    assert seeded.edges.count() < 480 and seeded.recall == pytest.approx(
        seeded.edges.count() / 500, abs=0.06
    )
    assert set(rows(refined.edges)) <= {(3500 + n, n) for n in range(500)}
    assert refined.edges.count() >= 495 and refined.recall == 1


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_estimate(spark):
    rng = np.random.default_rng(23)
    pairs = np.repeat(rng.standard_normal((20, 32)), 2, axis=0) + rng.normal(
        0, 0.01, (40, 32)
    )
    matrix = np.vstack(
        [pairs, 1 + rng.normal(0, 0.05, (300, 32)), rng.standard_normal((560, 32))]
    )
    search = build_search(spark, matrix, NNDescentSettings(audit_probes=900))
    search.compare(search.nodes.where("id >= 30").selectExpr("0L AS cell", "id"))
    assert search.result().recall == 0.25


def test_few_probes_detect_low_recall_on_sparse_graph_and_trigger_exact_fallback(
    spark, monkeypatch, caplog
):
    def assign_singleton_cells(search, attempt):
        assert len(search.audit.probes) == 16
        return search.nodes.selectExpr("id AS cell", "id")

    monkeypatch.setattr(
        nn_descent._NNDescentSearch, "hyperplane_cells", assign_singleton_cells
    )
    monkeypatch.setattr(nn_descent, "CELL_PART", 200)
    matrix = generate_similar_pairs(600, 1, 0.96)
    settings = NNDescentSettings(audit_probes=16, attempts=2)
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(matrix), SCHEMA), settings
    )
    assert rows(result_df) == [(*row, 1.0) for row in brute_force_duplicates(matrix)]
    assert "all nodes are compared" in caplog.text


def test_input_without_duplicates_reports_recall_and_excludes_synthetic_nodes(spark):
    result_df = embedding_duplicate_groups(
        small_table(spark, enumerate(np.eye(4)), SCHEMA)
    )
    assert rows(result_df) == [(n, 0, n, True, 1.0) for n in range(4)]


def test_handles_invalid_extreme_short_and_duplicate_vectors(spark):
    duplicates = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, -0.0]), (3, [1e-300])]
    invalid = [(4, None), (5, [0.0, 0.0]), (6, [0.0, 0.0]), (7, [1.0, None])]
    invalid += [(8, [math.inf, 0.0]), (9, [math.nan]), (10, [])]
    df = small_table(
        spark, [(None, [1.0, 0.0]), *duplicates, *invalid], SCHEMA
    ).selectExpr("*", "'x' AS id", "0 AS kept")
    expected = [
        (None, 0, None, True),
        *((n, 2, 1, n == 1) for n, _ in duplicates),
        *((n, 0, n, True) for n, _ in invalid),
    ]
    assert rows(embedding_duplicate_groups(df).drop("audited_recall")) == expected


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(small_table(spark, [], SCHEMA)).collect() == []
