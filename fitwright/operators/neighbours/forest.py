"""Approximate nearest neighbours from a forest of random-projection trees (Dasgupta and Freund 2008).

Each tree bisects the points along random high-variance directions until no cell has more than a few thousand.
A task splits its cell into small leaves several times over, compares the points within each leaf, and then
checks neighbours of neighbours. This gives the initial neighbour lists, which rounds of `descent` refine across
cell boundaries. Recall is measured against the exact neighbours of a small sample of probe points. The lists
are widened and more trees added only if they converge below the target recall. Exact search is the final fallback.

Each round shuffles every point dozens of times, so tables larger than `MANY_POINTS` are searched with
`regions` first. Trees and rounds then refine those lists only if their recall is below the target.

No tree is ever collected in one place. A cell that is too large for one task is hash-partitioned, and the same
small sample of guide points is replicated to every partition so that they all split on the same hyperplanes.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from fitwright.operators.blocks import MatrixBlocks, vectors_to_matrix
from fitwright.operators.joins import attach
from fitwright.operators.neighbours.descent import (
    NEIGHBOUR_LIST_SCHEMA,
    to_neighbour_lists,
    run_descent_round,
    merge_neighbour_lists,
)
from fitwright.operators.neighbours.regions import search_regions
from fitwright.operators.neighbours.search import DistinctPoints, find_nearest_points
from fitwright.sources.scratch import checkpoint, checkpoint_to_parquet

MANY_POINTS = 2**14
TASK_POINTS = 4096
# For a cell split across tasks: the approximate number of guide points, and the maximum bisections per pass.
GUIDE_POINTS = 2048
HALVINGS_AT_ONCE = 5

_DIRECTION_SAMPLE_SIZE = 256
_EXPANDED_NEIGHBOURS = 10
_VALUES_PER_BATCH = 2**17
_CELL_POINT_SCHEMA = "cell bigint, point_id bigint, digest bigint, point array<double>"

log = logging.getLogger(__name__)


class NeighbourSearchResult(NamedTuple):
    """Neighbour `pairs` (`point_id`, `distance`, `neighbour_id`), their measured recall, and the trees and rounds used."""

    pairs: DataFrame
    recall: float
    trees: int
    rounds: int


@dataclass(frozen=True)
class RandomProjectionForest:
    """Approximate k-NN search using random-projection trees and NN-Descent.

    Trees are built in batches of `trees_at_once`, and each batch widens the neighbour lists by `spare` entries.
    Each cell is split `divisions` times into leaves of at most `leaf_points`, then refined by `joins`
    neighbour-of-neighbour passes. Descent rounds run until the fraction of updated entries drops to `settled`.
    The search stops as soon as recall, measured on `probes` sample points, reaches `recall`, and falls back to
    exact search if `most_trees` trees are not enough. The probes only determine when to stop: every point is
    in every tree.
    """

    recall: float = 0.94
    probes: int = 500
    leaf_points: int = 512
    divisions: int = 5
    joins: int = 1
    spare: int = 12
    settled: float = 0.01
    trees_at_once: int = 2
    most_trees: int = 32
    seed: int = 0

    def nearest(self, points: DistinctPoints, k: int) -> NeighbourSearchResult:
        """Find the approximate k nearest neighbours of each distinct point, including the point itself."""
        if not points.n_candidates:
            return NeighbourSearchResult(_compute_exact_pairs(points, k), 1.0, 0, 0)
        probes = _RecallProbes(points.table, self.probes, min(k, points.n_candidates))
        neighbour_lists = None
        width = k
        num_trees = 0
        num_rounds = 0
        if points.n_candidates > MANY_POINTS:
            # The same probes both tune and evaluate this search, so target half the allowed miss rate.
            radii = np.array([*probes.radii.values()])
            target_recall = (1 + self.recall) / 2
            neighbour_lists = checkpoint_to_parquet(
                merge_neighbour_lists(
                    search_regions(points, k, probes.places, radii, target_recall), k
                ),
                "neighbour-lists",
            )
            recall, _ = probes.judge(neighbour_lists)
            log.info("The search by regions has a recall of %.3f", recall)
            if (
                recall >= self.recall
                and neighbour_lists.where(size("is_new") < probes.k).isEmpty()
            ):
                return NeighbourSearchResult(
                    _explode_neighbour_lists(neighbour_lists, k),
                    recall,
                    num_trees,
                    num_rounds,
                )
        while num_trees < self.most_trees:
            width += self.spare
            tree_lists = self._search_trees(
                points, range(num_trees, num_trees + self.trees_at_once), width
            )
            neighbour_lists = checkpoint_to_parquet(
                merge_neighbour_lists(
                    (
                        tree_lists
                        if neighbour_lists is None
                        else tree_lists.union(neighbour_lists)
                    ),
                    width,
                ),
                "neighbour-lists",
            )
            num_trees += self.trees_at_once
            recall, update_rate = probes.judge(neighbour_lists)
            while recall < self.recall and update_rate > self.settled:
                neighbour_lists = run_descent_round(
                    neighbour_lists, points.table, probes.dimensions, width
                )
                num_rounds = num_rounds + 1
                recall, update_rate = probes.judge(neighbour_lists)
                log.info(
                    "Round %d on %d trees renews %.3f, for a recall of %.3f",
                    num_rounds,
                    num_trees,
                    update_rate,
                    recall,
                )
            if recall >= self.recall:
                return NeighbourSearchResult(
                    _explode_neighbour_lists(neighbour_lists, k),
                    recall,
                    num_trees,
                    num_rounds,
                )
        log.info(
            "%d trees fall short of a recall of %.3f, so the search is finished exactly",
            num_trees,
            self.recall,
        )
        return NeighbourSearchResult(
            _compute_exact_pairs(points, k), 1.0, num_trees, num_rounds
        )

    def _search_trees(
        self, points: DistinctPoints, numbers: range, width: int
    ) -> DataFrame:
        root_cell_ids = explode(
            array(*(xxhash64(lit(self.seed), lit(tree_idx)) for tree_idx in numbers))
        )
        root_points = points.table.select(
            root_cell_ids.alias("cell"), "point_id", "digest", "point"
        )
        cell_points = _split_oversized_cells(root_points, points.n_candidates)
        return _apply_per_group(
            cell_points,
            ["cell"],
            partial(_search_cell, self, width),
            NEIGHBOUR_LIST_SCHEMA,
        )


class _RecallProbes:
    """A fixed-size sample of points with their exact k-th neighbour distances, computed in one pass over all points."""

    def __init__(self, points: DataFrame, num_probes: int, k: int):
        probes = (
            points.orderBy("digest")
            .limit(num_probes)
            .select("point_id", "point")
            .toArrow()
        )
        probe_vectors = vectors_to_matrix(probes["point"])

        def merge_top_k(*distances: np.ndarray) -> np.ndarray:
            return np.sort(np.hstack(distances), axis=1)[:, :k]

        def compute_block_top_k(block: np.ndarray) -> np.ndarray:
            return _distances(probe_vectors, block[_nearest(probe_vectors, block, k)])

        top_k_distances = MatrixBlocks(points.select("point")).fold(
            compute_block_top_k, merge_top_k
        )
        self.k = k
        self.places = probe_vectors
        self.dimensions = probe_vectors.shape[1]
        self.radii = dict(
            zip(probes["point_id"].to_pylist(), top_k_distances.max(axis=1))
        )

    def judge(self, neighbour_lists: DataFrame) -> tuple[float, float]:
        """Return the recall on the probes, excluding self-matches, and the fraction of all entries that are new."""
        top_k_entries = struct(
            "point_id", F.slice(arrays_zip("neighbours", "distances"), 1, self.k)
        )
        new_fraction = expr(
            "sum(size(array_remove(is_new, false))) / sum(size(is_new))"
        )
        probe_lists, update_rate = neighbour_lists.agg(
            collect_list(
                when(neighbour_lists.point_id.isin(*self.radii), top_k_entries)
            ),
            new_fraction,
        ).first()
        hits = sum(
            distance <= self.radii[probe_id]
            for probe_id, entries in probe_lists
            for neighbour_id, distance in entries
            if neighbour_id != probe_id
        )
        return (
            hits / (len(self.radii) * (self.k - 1)) if self.k > 1 else 1.0
        ), update_rate


def _explode_neighbour_lists(neighbour_lists: DataFrame, k: int) -> DataFrame:
    pairs_sql = f"inline(slice(arrays_zip(distances, neighbours), 1, {k})) AS (distance, neighbour_id)"
    return neighbour_lists.selectExpr("point_id", pairs_sql)


def _compute_exact_pairs(points: DistinctPoints, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("point_id").orderBy("distance", "neighbour_id")
    )
    ranked = find_nearest_points(points, k).withColumn("rank", rank)
    return ranked.where(col("rank") <= k).select("point_id", "distance", "neighbour_id")


def _apply_per_group(
    rows: DataFrame, keys: list[str], task: partial, schema: str
) -> DataFrame:
    """Apply `task` to each group. The partition count is explicit, since Spark would coalesce the small partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: task(group), schema)
    )


def _split_oversized_cells(cell_points: DataFrame, max_cell_size: int) -> DataFrame:
    """Bisect cells until each one fits in a single task."""
    cell_sizes = cell_points.groupBy("cell").count()
    while max_cell_size > TASK_POINTS:
        num_parts_sql = f"ceil(count / {TASK_POINTS})"
        assigned_part_sql = f"pmod(digest, {num_parts_sql})"
        is_guide_sql = f"pmod(xxhash64(cell, digest), count) < {GUIDE_POINTS}"
        partitioned = attach(cell_points, cell_sizes, ["cell"]).selectExpr(
            "*",
            f"{is_guide_sql} AS is_guide",
            f"explode(if({is_guide_sql}, sequence(0, {num_parts_sql} - 1), array({assigned_part_sql}))) AS part",
        )
        partitioned = partitioned.withColumn(
            "is_own", expr(f"part = {assigned_part_sql}")
        )
        cell_points = checkpoint(
            _apply_per_group(
                partitioned,
                ["cell", "part"],
                partial(_split_cell_partition, TASK_POINTS),
                _CELL_POINT_SCHEMA,
            )
        )
        cell_sizes = cell_points.groupBy("cell").count()
        max_cell_size = cell_sizes.agg(F.max("count")).first()[0]
    return cell_points


def _split_cell_partition(task_points: int, part: pa.Table) -> pa.Table:
    part = part.sort_by("digest")
    # Target half a task's capacity to allow for sampling error in the medians estimated from the guide points.
    depth = min(
        math.ceil(math.log2(2 * part["count"][0].as_py() / task_points)),
        HALVINGS_AT_ONCE,
    )
    cell_ids = np.empty(len(part), np.int64)
    points = vectors_to_matrix(part["point"])
    is_guide = part["is_guide"].to_numpy()
    for leaf_id, rows in _iter_leaves(points, part["cell"][0].as_py(), is_guide, depth):
        cell_ids[rows] = leaf_id
    return (
        part.select(["point_id", "digest", "point"])
        .add_column(0, "cell", [cell_ids])
        .filter(part["is_own"])
    )


def _search_cell(forest: RandomProjectionForest, k: int, cell: pa.Table) -> pa.Table:
    cell, k = cell.sort_by("digest"), min(k, len(cell))
    points = vectors_to_matrix(cell["point"])
    ids = cell["point_id"].to_numpy()
    cell_id = cell["cell"][0].as_py()
    depth = math.ceil(math.log2(len(cell) / max(forest.leaf_points, 2 * k)))
    candidates = np.hstack(
        [
            _find_nearest_in_leaves(points, cell_id + division, depth, k)
            for division in range(forest.divisions)
        ]
    )
    nearest, distances = _refine_neighbours(points, candidates, k, 0)
    for _ in range(forest.joins):
        nearest, distances = _refine_neighbours(
            points, nearest, k, _EXPANDED_NEIGHBOURS
        )
    return pa.table(
        to_neighbour_lists(
            ids.repeat(k),
            ids[nearest].ravel(),
            distances.ravel(),
            np.ones(nearest.size, bool),
        )
    )


def _find_nearest_in_leaves(
    points: np.ndarray, name: int, depth: int, k: int
) -> np.ndarray:
    nearest = np.empty((len(points), k), np.int32)
    for _, rows in _iter_leaves(points, name, np.ones(len(points), bool), depth):
        nearest[rows] = rows[_nearest(points[rows], points[rows], k)]
    return nearest


def _refine_neighbours(
    points: np.ndarray, neighbour_lists: np.ndarray, k: int, num_expanded: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest candidates and their distances, nearest first.

    Candidates come from the point's own list and the lists of its first `num_expanded` neighbours after itself.
    """
    nearest = np.empty((len(points), k), np.int32)
    distances = np.empty((len(points), k))
    num_batches = min(
        neighbour_lists.size * (num_expanded + 1) * points.shape[1] // _VALUES_PER_BATCH
        + 1,
        len(points),
    )
    for rows in np.array_split(np.arange(len(points)), num_batches):
        candidates = np.sort(
            neighbour_lists[
                np.column_stack([rows, neighbour_lists[rows, 1 : num_expanded + 1]])
            ].reshape(len(rows), -1)
        )
        candidate_distances = _distances(points[rows], points.take(candidates, axis=0))
        # Set duplicates to NaN so they sort last, even after distances that overflow to infinity.
        candidate_distances[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.nan
        top_k = (
            np.arange(len(rows))[:, np.newaxis],
            candidate_distances.argsort(axis=1)[:, :k],
        )
        nearest[rows], distances[rows] = candidates[top_k], candidate_distances[top_k]
    return nearest, distances


def _iter_leaves(
    points: np.ndarray, name: int, is_guide: np.ndarray, depth: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and row indices of each leaf. Splits depend only on the cell ID (`name`) and the guide points.

    Rows are sorted by digest, so breaking ties by position is consistent across all partitions of a cell.
    """
    stack = [(name % 2**63, np.arange(len(points)), depth)]
    while stack:
        name, rows, remaining_depth = stack.pop()
        guide_idx = np.flatnonzero(is_guide[rows])
        rng = np.random.default_rng(name)
        lower_id, upper_id = rng.integers(2**63, size=2).tolist()
        if remaining_depth < 1 or len(guide_idx) < 2:
            yield lower_id, rows
            continue
        # Compute the dot product without BLAS, whose rounding can depend on the other rows.
        projections = (
            points[rows]
            * _sample_split_direction(
                points[rows[guide_idx[:_DIRECTION_SAMPLE_SIZE]]], rng
            )
        ).sum(axis=1)
        median_idx = guide_idx[
            np.argsort(projections[guide_idx], kind="stable")[len(guide_idx) // 2]
        ]
        is_lower = (projections < projections[median_idx]) | (
            projections == projections[median_idx]
        ) & (rows < rows[median_idx])
        stack += [
            (lower_id, rows[is_lower], remaining_depth - 1),
            (upper_id, rows[~is_lower], remaining_depth - 1),
        ]


def _sample_split_direction(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a random direction, biased towards high variance by one step of power iteration."""
    centred = sample - sample.mean(axis=0)
    centred /= np.abs(centred).max() or 1.0
    return centred @ (rng.standard_normal(len(sample)) @ centred) @ centred


def _nearest(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's k nearest candidates, using a matrix product."""
    origin = np.median(candidates[:_DIRECTION_SAMPLE_SIZE], axis=0)
    k = min(k, len(candidates))
    centred = candidates - origin
    scores = (centred**2).sum(axis=1) - 2 * (queries - origin) @ centred.T
    return np.argpartition(scores, k - 1, axis=1)[:, :k]


def _distances(queries: np.ndarray, candidates_per_query: np.ndarray) -> np.ndarray:
    diffs = candidates_per_query - queries[:, np.newaxis]
    return np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs))
