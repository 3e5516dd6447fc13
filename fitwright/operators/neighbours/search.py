"""Exact, distributed nearest-neighbour search over distinct points.

1. Identical rows are deduplicated into one weighted point, so duplicates add no search cost.
2. A k-d tree partitions the space into balanced cells. Each query searches its own cell, which gives
   an upper bound on its k-th neighbour distance.
3. Each query then searches only the other cells within that bound, and a window function ranks its
   few matches.

Task size does not grow with the data. Once the tree reaches its maximum depth, each cell's candidates
are split into shards. If a shard receives too many queries, they are split into lanes (query
partitions), each with a copy of the shard's candidates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    struct,
)

from fitwright.operators.blocks import Batches, MatrixBlocks, vectors_to_matrix
from fitwright.operators.frames import apply_in_groups
from fitwright.operators.neighbours.cell_search import RESULT_SCHEMA, search_cell
from fitwright.operators.neighbours.cells import KDTree
from fitwright.sources.scratch import checkpoint

# The hash comes first so that sort-merge joins rarely need to compare arrays.
POINT_KEY = ("digest", "point", "fold", "label")

SMALLEST_CELL = 512
LARGEST_CELL = 32_768
MAX_DEPTH = 17
# Tree levels fitted on one small sample. Executor tasks split each resulting cell further using its own points.
TOP_DEPTH = 6
CANDIDATES_PER_SHARD = 1_000_000
QUERIES_PER_LANE = 200_000
_MIN_CELLS = 8
_SAMPLE_SIZE = 4096
_SAMPLES_PER_CELL = 16

# Maps points and their search radii to the row index and shard of each (query, shard) pair to search.
_Router = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def prepare_search_rows(
    rows: DataFrame,
    point: Column,
    is_query: Column | bool = True,
    is_candidate: Column | bool = True,
    fold: Column | int = 0,
    label: Column | int = 0,
) -> DataFrame:
    """Convert rows to the search input schema, keeping the original columns in the `row` struct."""
    fields = {
        "point": point,
        "fold": fold,
        "label": label,
        "is_query": is_query,
        "is_candidate": is_candidate,
    }
    search_df = rows.select(
        struct("*").alias("row"), *(lit(v).alias(name) for name, v in fields.items())
    )
    return search_df.withColumn("digest", expr("xxhash64(point, fold, label)"))


class DistinctPoints(NamedTuple):
    """Distinct points with their counts, an upper bound on distances, and the maximum number of rows per point."""

    table: DataFrame
    n_queries: int
    n_candidates: int
    longest: float
    most_copies: int


def deduplicate_points(*search_dfs: DataFrame) -> DistinctPoints:
    """Deduplicate prepared search rows, giving each point a `point_id` and its candidate row count as `weight`."""
    rows = reduce(
        lambda left, right: left.unionByName(right),
        (df.drop("row") for df in search_dfs),
    )
    agg_exprs = (
        "bool_or(is_query) AS is_query",
        "count_if(is_candidate) AS weight",
        "count(*) AS copies",
    )
    points = rows.groupBy(*POINT_KEY).agg(*map(expr, agg_exprs))
    points_df = checkpoint(points.withColumn("point_id", monotonically_increasing_id()))
    summary = points_df.selectExpr(
        "count_if(is_query)",
        "count_if(weight > 0)",
        "coalesce((max(array_max(point)) - min(array_min(point))) * sqrt(max(size(point))), 0)",
        "coalesce(max(copies), 0)",
    )
    return DistinctPoints(points_df, *summary.first())


def find_nearest_points(
    points: DistinctPoints, k: int, tolerance: float = 0.0
) -> DataFrame:
    """Find each query point's candidate points up to its k-th nearest candidate row, including ties.

    Returns `point_id`, `neighbour_id`, the neighbour's `label` and `weight`, `squared_distance`, and
    `n_nearer`, the number of candidate rows that are nearer by more than `tolerance`. Points in the
    same fold are never neighbours, except in fold 0.
    """
    points_df, n_queries, n_candidates, max_distance, _ = points
    if not (n_queries and n_candidates):
        return _rank_neighbours(
            points_df.sparkSession.createDataFrame([], RESULT_SCHEMA),
            k,
            tolerance,
            max_distance,
        )

    queries = points_df.where("is_query").withColumns(
        {"weight": lit(0), "radius": lit(math.inf)}
    )
    candidates = points_df.where("weight > 0").withColumn("radius", lit(0.0))
    tree = _fit_kd_tree(candidates, n_candidates)
    shards_per_cell = math.ceil(n_candidates / len(tree) / CANDIDATES_PER_SHARD)
    search = _CellSearch(candidates, tree, shards_per_cell, n_queries, k, tolerance)
    matches = search.run(
        queries,
        lambda points, _: (np.arange(len(points)), tree.home(points) * shards_per_cell),
    )
    if len(tree) * shards_per_cell > 1:

        def route_to_remaining_shards(
            points: np.ndarray, radius: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            row_idx, cell, _ = tree.others_within(points, radius + tolerance)
            all_row_idx = np.arange(len(points))
            home_cell = tree.home(points)
            routes = [
                (row_idx, cell * shards_per_cell + shard)
                for shard in range(shards_per_cell)
            ]
            routes += [
                (all_row_idx, home_cell * shards_per_cell + shard)
                for shard in range(1, shards_per_cell)
            ]
            return tuple(map(np.concatenate, zip(*routes)))

        first_pass_matches = checkpoint(matches)
        second_pass_queries = first_pass_matches.withColumns(
            {"label": lit(0), "weight": lit(0)}
        )
        matches = first_pass_matches.unionByName(
            search.run(second_pass_queries, route_to_remaining_shards)
        )
    return _rank_neighbours(matches, k, tolerance, max_distance)


def _sample_points(points: DataFrame, n_points: int, size: int) -> DataFrame:
    """Deterministically sample about `size` points. The sample affects only partitioning, not results."""
    return points.where(pmod("digest", n_points) < size).select("point", "digest")


def _to_sorted_matrix(sample: pa.Table) -> np.ndarray:
    return vectors_to_matrix(sample.sort_by("digest")["point"])


def _fit_kd_tree(candidates: DataFrame, n_candidates: int) -> KDTree:
    target_cells = max(math.ceil(n_candidates / LARGEST_CELL), _MIN_CELLS)
    max_cells = max(1, n_candidates // SMALLEST_CELL)
    depth = min((target_cells - 1).bit_length(), max_cells.bit_length() - 1, MAX_DEPTH)
    top_tree = KDTree.fit(
        _to_sorted_matrix(
            _sample_points(candidates, n_candidates, _SAMPLE_SIZE).toArrow()
        ),
        min(depth, TOP_DEPTH),
    )
    if depth == top_tree.depth:
        return top_tree
    return _deepen_tree(
        top_tree,
        _sample_points(candidates, n_candidates, _SAMPLES_PER_CELL * 2**depth),
        depth - top_tree.depth,
    )


def _deepen_tree(top_tree: KDTree, sample_df: DataFrame, depth: int) -> KDTree:
    """Extend each cell by `depth` levels in a separate task. Only the splits are collected to the driver."""

    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(top_tree.home(vectors_to_matrix(batch["point"])), pa.int32()),
            )

    def fit_subtree(group: pa.Table) -> pa.Table:
        cell = group["cell"][0].as_py()
        return pa.table(
            {
                "cell": [cell],
                "nodes": [
                    top_tree.subtree(cell, _to_sorted_matrix(group), depth).ravel()
                ],
            }
        )

    assigned_df = sample_df.mapInArrow(
        assign_cells, sample_df.schema.toNullable().add("cell", "integer")
    )
    subtrees_df = apply_in_groups(
        assigned_df,
        "cell",
        len(top_tree),
        fit_subtree,
        "cell bigint, nodes array<double>",
    )
    return top_tree.deepened(
        {
            cell: np.reshape(nodes, (-1, 2**depth))
            for cell, nodes in subtrees_df.collect()
        },
        depth,
    )


@dataclass(frozen=True)
class _CellSearch:
    candidates: DataFrame
    cells: KDTree
    shards: int
    n_queries: int
    k: int
    tolerance: float

    def run(self, queries: DataFrame, router: _Router) -> DataFrame:
        """Route queries to their shards and search each shard's candidates."""
        tree = self.cells
        shards_per_cell = self.shards
        k = self.k
        tolerance = self.tolerance
        lane_counts = self._lanes(queries, router)
        first_lane = lane_counts.cumsum() - lane_counts

        def route_queries(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_idx, shard = router(
                    vectors_to_matrix(batch["point"]), batch["radius"].to_numpy()
                )
                lane = (
                    first_lane[shard]
                    + batch["point_id"].to_numpy()[row_idx] % lane_counts[shard]
                )
                yield batch.take(row_idx).append_column(
                    "lane", pa.array(lane, pa.int32())
                )

        def replicate_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = (
                    tree.home(vectors_to_matrix(batch["point"])) * shards_per_cell
                    + batch["point_id"].to_numpy() % shards_per_cell
                )
                for offset in range(lane_counts[shard].max()):
                    row_idx = np.flatnonzero(offset < lane_counts[shard])
                    lane = first_lane[shard[row_idx]] + offset
                    yield batch.take(row_idx).append_column(
                        "lane", pa.array(lane, pa.int32())
                    )

        def search_lane(group: pa.Table) -> pa.Table:
            lane_queries = group.filter(pc.field("weight") == 0)
            lane_candidates = group.filter(pc.field("weight") > 0)
            return search_cell(lane_queries, lane_candidates, k, tolerance)

        def assign_lanes(points: DataFrame, map_func: Callable) -> DataFrame:
            projected_df = points.selectExpr(
                "point_id", "point", "fold", "label", "bigint(weight)", "radius"
            )
            return projected_df.mapInArrow(
                map_func, projected_df.schema.toNullable().add("lane", "integer")
            )

        routed_df = assign_lanes(queries, route_queries).unionByName(
            assign_lanes(self.candidates, replicate_candidates)
        )
        return apply_in_groups(
            routed_df, "lane", int(lane_counts.sum()), search_lane, RESULT_SCHEMA
        )

    def _lanes(self, queries: DataFrame, router: _Router) -> np.ndarray:
        """Estimate the number of lanes each shard needs by routing a sample of the queries."""
        n_shards = len(self.cells) * self.shards
        if self.n_queries <= QUERIES_PER_LANE:
            return np.ones(n_shards, int)

        def count_queries_per_shard(matrix: np.ndarray) -> np.ndarray:
            return np.bincount(
                router(matrix[:, :-1], matrix[:, -1])[1], minlength=n_shards
            )

        fraction = min(1.0, max(_SAMPLE_SIZE / self.n_queries, 100 / QUERIES_PER_LANE))
        sample_df = queries.sample(fraction, seed=0).select("point", "radius")
        query_counts = (
            MatrixBlocks(sample_df).fold(count_queries_per_shard, np.add) / fraction
        )
        return np.ceil(query_counts / QUERIES_PER_LANE).clip(1).astype(int)


def _window_weight_sql(order: str, start: str, end: str) -> str:
    return f"sum(weight) OVER (PARTITION BY point_id ORDER BY {order} RANGE BETWEEN {start} AND {end})"


def count_nearer_sql(order: str) -> str:
    """Build SQL that counts the query's candidate rows sorting strictly before the current pair by `order`."""
    ties = _window_weight_sql(order, "CURRENT ROW", "CURRENT ROW")
    return f"{_window_weight_sql(order, 'UNBOUNDED PRECEDING', 'CURRENT ROW')} - {ties}"


def _rank_neighbours(
    found: DataFrame, k: int, tolerance: float, max_distance: float
) -> DataFrame:
    """Rank each query's matches and keep the top k, including ties. `max_distance` must bound all distances."""
    n_nearer = count_nearer_sql("squared_distance")
    if tolerance:
        n_nearer = f"coalesce({_window_weight_sql('distance', 'UNBOUNDED PRECEDING', f'{tolerance!r}D PRECEDING')}, 0)"
        # At very large distances the tolerance can be lost to rounding, which would make a pair count itself.
        if not math.ulp(max_distance) < tolerance:
            n_nearer = f"least({n_nearer}, {count_nearer_sql('distance')})"
    return (
        found.repartition("point_id")
        .select("point_id", inline("found"))
        .withColumn("distance", sqrt("squared_distance"))
        .withColumn("n_nearer", expr(n_nearer))
        .where(col("n_nearer") < k)
    )
