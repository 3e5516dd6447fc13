"""Test neighbour joins against brute force, using tiny cells to exercise every cross-cell code path."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from fitwright.operators import joins
from fitwright.operators.neighbours import cell_search, descent, forest, regions, search
from fitwright.operators.neighbours.cells import KDTree
from fitwright.operators.neighbours.joins import find_approximate_neighbours, knn_join
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table
from tests import brute_force
from tests.helpers import (
    to_indexed_pandas,
    estimated_bytes,
    physical_plan,
    rows,
    to_spark_df,
)

RNG = np.random.default_rng(3)
LAYOUTS = {
    "lattice with ties": (RNG.integers(0, 8, (150, 3)), RNG.integers(0, 8, (600, 3))),
    "a third are copies": (
        np.vstack([np.zeros((5, 3)), RNG.integers(-99, 99, (60, 3))]),
        np.vstack([np.zeros((200, 3)), RNG.integers(-99, 99, (400, 3))]),
    ),
    "queries far away": (
        10**6 + RNG.integers(0, 50, (150, 3)),
        RNG.integers(0, 1000, (600, 3)),
    ),
    "one point nearest to a third": (
        np.vstack([500 + RNG.integers(0, 50, (100, 3)), RNG.integers(0, 99, (200, 3))]),
        np.vstack(
            [np.full((1, 3), 500), np.zeros((80, 3)), RNG.integers(0, 99, (300, 3))]
        ),
    ),
    "on one line": (
        RNG.integers(0, 900, (80, 1)) * [1, 2, 0],
        RNG.integers(0, 900, (500, 1)) * [1, 2, 0],
    ),
    "fewer than k": (RNG.integers(0, 9, (10, 3)), RNG.integers(0, 9, (3, 3))),
    "no candidates": (np.ones((2, 3)), np.full((1, 3), np.nan)),
}


@pytest.fixture
def small_cells(monkeypatch):
    for setting in ("SMALLEST_CELL", "LARGEST_CELL", "QUERIES_PER_LANE"):
        monkeypatch.setattr(search, setting, 32)
    monkeypatch.setattr(search, "MAX_DEPTH", 3)
    monkeypatch.setattr(search, "TOP_DEPTH", 1)
    monkeypatch.setattr(search, "CANDIDATES_PER_SHARD", 48)
    monkeypatch.setattr(cell_search, "LEAF_POINTS", 8)
    monkeypatch.setattr(forest, "TASK_POINTS", 200)
    monkeypatch.setattr(forest, "GUIDE_POINTS", 100)
    monkeypatch.setattr(forest, "HALVINGS_AT_ONCE", 2)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_knn_join_matches_brute_force(spark, small_cells, layout):
    queries, candidates = LAYOUTS[layout]
    input_dfs = [
        to_spark_df(spark, pd.DataFrame(points, columns=list("xyz")).reset_index())
        for points in LAYOUTS[layout]
    ]
    squared_distances = pd.DataFrame(((queries[:, None] - candidates) ** 2).sum(axis=2))
    ranks = squared_distances.rank(axis=1, method="min").to_numpy()
    joined_df = knn_join(*input_dfs, list("xyz"), "index", k=5)
    assert rows(joined_df) == [
        (i, j, squared_distances[j][i], ranks[i, j]) for i, j in np.argwhere(ranks <= 5)
    ]
    assert "Cartesian" not in physical_plan(
        joined_df
    ) and "NestedLoop" not in physical_plan(joined_df)


def test_knn_join_ranks_integers_exactly_beyond_double_precision(spark):
    max_int = 2**31 - 1
    queries_df = small_table(spark, [(0, max_int, 0)], "id int, x int, y int")
    candidates_df = small_table(
        spark, [(y, 0, y) for y in range(4)] + [(9, 0, -1)], "id int, x int, y int"
    )
    expected = [
        (0, 0, max_int**2, 1),
        (0, 1, max_int**2 + 1, 2),
        (0, 9, max_int**2 + 1, 2),
    ]
    assert rows(knn_join(queries_df, candidates_df, ["x", "y"], "id", k=2)) == expected


def test_salted_join_handles_distant_integer_neighbour_shared_by_all_queries(
    spark, small_cells
):
    max_int = 2**31 - 1
    queries_df = small_table(
        spark, [(y, max_int, y) for y in range(120)], "id int, x int, y int"
    )
    candidates_df = small_table(spark, [(7, 0, 0), (8, -9, 0)], "id int, x int, y int")
    assert rows(knn_join(queries_df, candidates_df, ["x", "y"], "id", k=1)) == [
        (y, 7, max_int**2 + y**2, 1) for y in range(120)
    ]


def search_forest(spark, points, forest_config, k):
    """Return the forest's search result and the fraction of returned neighbours that are true nearest neighbours."""
    distinct_points = search.deduplicate_points(
        search.prepare_search_rows(
            small_table(spark, zip(points), "v array<double>"), col("v")
        )
    )
    result = forest_config.nearest(distinct_points, k)
    vectors = np.stack(to_indexed_pandas(distinct_points.table, "point_id").point)
    returned_distances = np.array(rows(result.pairs))[:, 1].reshape(len(points), k)
    radii = np.sort(brute_force.distances(vectors, vectors), axis=1)[:, [k - 1]]
    return result, np.mean(returned_distances[:, 1:] <= radii + 1e-12)


def test_forest_falls_back_to_exact_search_below_target_recall(spark):
    forest_config = forest.RandomProjectionForest(
        leaf_points=20,
        divisions=1,
        joins=0,
        spare=0,
        settled=1,
        trees_at_once=1,
        most_trees=2,
    )
    result, recall = search_forest(
        spark, np.random.default_rng(5).normal(size=(400, 12)), forest_config, 6
    )
    assert (result.trees, result.recall, recall) == (2, 1, 1)


def test_larger_input_needs_more_descent_rounds_but_no_more_trees(spark):
    datasets = (
        np.random.default_rng(size).normal(size=(size, 30)) for size in (400, 4000)
    )
    forest_config = forest.RandomProjectionForest(leaf_points=64, divisions=2, joins=0)
    (small_result, small_recall), (large_result, large_recall) = (
        search_forest(spark, points, forest_config, 20) for points in datasets
    )
    assert (
        small_result.trees == large_result.trees == 2
        and 0 < small_result.rounds < large_result.rounds
    )
    assert min(
        small_recall, large_recall
    ) >= 0.93 and large_result.recall == pytest.approx(large_recall, abs=0.02)


def test_approximate_neighbours_meet_recall_and_order_duplicates_by_key(
    spark, small_cells
):
    points = np.vstack(
        [np.zeros((300, 12)), np.random.default_rng(4).normal(size=(900, 12))]
    )
    df = to_spark_df(
        spark, pd.DataFrame({"id": range(len(points)), "vector": list(points)})
    )
    forest_config = forest.RandomProjectionForest(
        recall=0.96, leaf_points=100, trees_at_once=6
    )
    result = np.array(
        rows(find_approximate_neighbours(df, "vector", "id", 5, forest_config))
    ).reshape(len(points), 5, 4)
    assert result[2, :, 2].tolist() == [0, 1, 3, 4, 5]
    assert result[299, :, 2].tolist() == [0, 1, 2, 3, 4]
    kth_distances = np.sort(brute_force.distances(points, points), axis=1)[:, [5]]
    assert np.mean((result[:, :, 3] <= kth_distances + 1e-12)[300:]) >= 0.93


def test_large_table_meets_recall_without_descent_round_shuffles(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(20_000, 8)) @ rng.normal(size=(8, 30)) + rng.normal(
        size=(20_000, 30)
    )
    distinct_points = search.deduplicate_points(
        search.prepare_search_rows(
            small_table(spark, zip(points), "v array<double>"), col("v")
        )
    )
    result = forest.RandomProjectionForest().nearest(distinct_points, 20)
    assert (result.trees, result.rounds) == (0, 0)
    vectors = to_indexed_pandas(distinct_points.table, "point_id").point
    pairs = to_indexed_pandas(result.pairs, "point_id", "neighbour_id")
    neighbours = vectors.index.get_indexer(pairs.index.get_level_values(1)).reshape(
        20_000, 20
    )[::400]
    returned_distances = pairs.distance.to_numpy().reshape(20_000, 20)[::400]
    distance_matrix = brute_force.distances(np.stack(vectors)[::400], np.stack(vectors))
    np.testing.assert_allclose(
        returned_distances,
        np.take_along_axis(distance_matrix, neighbours, axis=1),
        rtol=1e-12,
    )
    assert (
        np.mean(returned_distances <= np.sort(distance_matrix, axis=1)[:, [19]] + 1e-12)
        >= 0.94
    )


def test_sharded_region_search_returns_k_neighbours_even_for_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "MANY_POINTS", 100)
    monkeypatch.setattr(regions, "RESIDENTS_PER_SHARD", 12)
    monkeypatch.setattr(regions, "VISITORS_PER_LANE", 70)
    points = 1e6 + np.vstack(
        [np.random.default_rng(12).normal(size=(900, 4)), 500 * np.eye(4)]
    )
    result, recall = search_forest(
        spark, points, forest.RandomProjectionForest(recall=0.99, probes=904), 6
    )
    assert (
        result.trees == 0 and recall >= 0.99 and result.recall == pytest.approx(recall)
    )
    assert (
        to_indexed_pandas(result.pairs, "point_id", "neighbour_id")
        .groupby("point_id")
        .size()
        .tolist()
        == [6] * 904
    )


@pytest.mark.parametrize("columns", [5, 95, 96, 1000])
def test_smallest_k_indices_match_full_sort(columns):
    values = np.random.default_rng(13).integers(300, size=(200, columns))
    indices = regions._smallest_k_indices(values, 5)
    assert {len(set(row_indices)) for row_indices in indices} == {5}
    np.testing.assert_array_equal(
        np.take_along_axis(values, indices, axis=1), np.sort(values)[:, :5]
    )


def test_local_join_improves_recall_within_cell():
    points = np.random.default_rng(6).normal(size=(2000, 10))
    cell = pa.table(
        {
            "cell": [7] * 2000,
            "point_id": range(2000),
            "digest": range(2000),
            "point": list(points),
        }
    )
    true_neighbours = brute_force.distances(points, points).argsort(axis=1)[:, :12]
    recalls = []
    for num_joins in (0, 1):
        neighbour_lists = forest._search_cell(
            forest.RandomProjectionForest(leaf_points=64, divisions=3, joins=num_joins),
            12,
            cell,
        )
        neighbour_sets = list(map(set, neighbour_lists["neighbours"].to_pylist()))
        assert set(map(len, neighbour_sets)) == {12}
        recalls.append(
            np.mean(
                [
                    len(actual.intersection(expected)) / 12
                    for actual, expected in zip(neighbour_sets, true_neighbours)
                ]
            )
        )
    assert recalls[1] > recalls[0] + 0.15


def test_medium_table_is_split_into_cells_of_bounded_size(spark):
    points = enumerate(np.random.default_rng(9).normal(size=(20_000, 2)))
    points_df = small_table(spark, points, "point_id bigint, point array<double>")
    cells_df = forest._split_oversized_cells(
        points_df.selectExpr("7L AS cell", "xxhash64(point_id) AS digest", "*"), 20_000
    )
    assert rows(cells_df.select("point_id")) == [(n,) for n in range(20_000)]
    assert max(size for _, size in cells_df.groupBy("cell").count().collect()) < 5000


def make_neighbour_lists_df(spark, distance_matrix, initial_neighbours, is_new):
    def make_row(point_id, neighbour_ids):
        sorted_ids = sorted(
            {point_id, *neighbour_ids}, key=distance_matrix[point_id].item
        )
        return (
            point_id,
            sorted_ids,
            distance_matrix[point_id, sorted_ids],
            [is_new(point_id, neighbour_id) for neighbour_id in sorted_ids],
        )

    return small_table(
        spark,
        [make_row(*pair) for pair in enumerate(initial_neighbours)],
        descent.NEIGHBOUR_LIST_SCHEMA,
    )


def test_descent_round_compares_new_members_with_whole_neighbourhood(
    spark, small_cells
):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(200, 6))
    distance_matrix = brute_force.distances(points, points)
    initial_neighbours = [
        {point_id, *rng.integers(200, size=4).tolist()} for point_id in range(200)
    ]

    def is_new(point_id, neighbour_id):
        return point_id != neighbour_id and (point_id + neighbour_id) % 5 == 0

    candidates = [set(neighbour_ids) for neighbour_ids in initial_neighbours]
    for centre_id in range(200):
        neighbourhood = initial_neighbours[centre_id] | {
            source_id
            for source_id in range(200)
            if centre_id in initial_neighbours[source_id]
        }
        for member_id in neighbourhood:
            candidates[member_id] |= {
                other_id
                for other_id in neighbourhood
                if is_new(centre_id, member_id) or is_new(centre_id, other_id)
            }

    points_df = small_table(
        spark, enumerate(points), "point_id bigint, point array<double>"
    )
    updated_lists = rows(
        descent.run_descent_round(
            make_neighbour_lists_df(spark, distance_matrix, initial_neighbours, is_new),
            points_df,
            dimensions=6,
            width=5,
        )
    )
    assert len(updated_lists) == 200
    for point_id, neighbours, distances, new_flags in updated_lists:
        assert (
            neighbours
            == sorted(candidates[point_id], key=distance_matrix[point_id].item)[:5]
        )
        assert distances == pytest.approx(distance_matrix[point_id, neighbours])
        assert new_flags == [
            neighbour_id not in initial_neighbours[point_id]
            for neighbour_id in neighbours
        ]


def test_spark_size_estimate_stays_bounded_across_descent_rounds(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(100, 4))
    points_df = checkpoint(
        small_table(spark, enumerate(points), "point_id bigint, point array<double>")
    )
    initial_neighbours = rng.integers(100, size=(100, 4)).tolist()
    neighbour_lists_df = make_neighbour_lists_df(
        spark,
        brute_force.distances(points, points),
        initial_neighbours,
        lambda point_id, neighbour_id: point_id != neighbour_id,
    )
    for _ in range(3):
        neighbour_lists_df = descent.run_descent_round(
            neighbour_lists_df, points_df, dimensions=4, width=5
        )
    assert len(str(estimated_bytes(neighbour_lists_df))) <= 6


def test_hub_reverse_neighbours_are_salted_and_converged_neighbourhoods_are_skipped(
    spark,
):
    neighbour_lists_df = make_neighbour_lists_df(
        spark,
        1 - np.eye(2000),
        [{0}] * 2000,
        lambda point_id, neighbour_id: point_id == 1 and neighbour_id == 0,
    )
    members = descent.build_neighbourhoods(neighbour_lists_df, dimensions=3, width=2)[
        0
    ].toPandas()
    sizes = members.groupby("circle").point_id.nunique()
    assert members.point_id.nunique() == 2000 and members.task.nunique() > 1
    assert (
        len(sizes) == 1 + -(-2000 // descent.REVERSE_NEIGHBOURS_PER_SALT)
        and sizes.max() < 2 * descent.REVERSE_NEIGHBOURS_PER_SALT
    )
    assert members.groupby("circle").point_id.min().eq(0).all()


def test_merging_batches_truncates_neighbour_list_to_width():
    batches = [
        descent.to_neighbour_lists(
            *map(np.array, ([7, 7], [n, 50], [n, 0.5], [True, n != 9]))
        )
        for n in range(20)
    ]
    [merged] = pa.Table.from_batches(
        descent._merge_sorted_batches(3, batches)
    ).to_pylist()
    assert list(merged.values()) == [7, [0, 50, 1], [0, 0.5, 1], [True, False, True]]


def test_incrementally_deepened_kd_tree_matches_single_fit():
    points = np.random.default_rng(7).normal(size=(256, 3))
    top_tree = KDTree.fit(points, depth=2)
    full_tree = KDTree.fit(points, depth=5)
    deepened_tree = top_tree.deepened(
        {
            cell: top_tree.subtree(cell, points[top_tree.home(points) == cell], 3)
            for cell in range(4)
        },
        3,
    )
    np.testing.assert_equal(vars(deepened_tree), vars(full_tree))


@pytest.mark.parametrize("more_depth", [0, 2])
@settings(deadline=None)
@given(
    arrays(
        float, (32, 3), elements=st.integers(-4, 4).map(float) | st.floats(-1e6, 1e6)
    ),
    st.floats(0, 10),
)
def test_radius_query_covers_cells_of_all_points_in_range(more_depth, points, radius):
    top_tree = KDTree.fit(points, depth=3)
    subtrees = {
        cell: top_tree.subtree(
            cell, points[top_tree.home(points) == cell][1:], more_depth
        )
        for cell in range(6)
    }
    tree = top_tree.deepened(subtrees, more_depth)
    cell_ids = tree.home(points)
    covered_pairs = {
        *enumerate(cell_ids),
        *zip(*tree.others_within(points, np.full(len(points), radius))[:2]),
    }
    assert {
        (i, cell_ids[j])
        for i, j in np.argwhere(brute_force.distances(points, points) <= radius)
    } <= covered_pairs
