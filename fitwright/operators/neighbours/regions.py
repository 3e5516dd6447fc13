"""Approximate nearest neighbours for large tables using an inverted file index (Jégou, Douze and Schmid 2011).

Each point is assigned to the region of its nearest centroid. As a query, it visits its nearest few regions and is
compared with every point assigned to them. Each point is therefore shuffled only a few times, whereas one `descent`
iteration on a large table shuffles it once for each of the dozens of neighbourhoods it belongs to. The number of
regions to visit is calibrated against the exact neighbours of the probe points.

Only the centroids are fitted on a sample. Task size does not grow with the table: the candidates of a large region
are split into shards, and the queries of a heavily visited region into lanes (query partitions).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from fitwright.operators.blocks import (
    Batches,
    MatrixBlocks,
    sum_in_strips,
    vectors_to_matrix,
)
from fitwright.operators.frames import apply_in_groups
from fitwright.operators.neighbours.descent import (
    NEIGHBOUR_LIST_SCHEMA,
    to_neighbour_lists,
)
from fitwright.operators.neighbours.search import DistinctPoints

POINTS_PER_REGION = 2**14
MIN_REGIONS = 32
MAX_REGIONS = 1024
SAMPLES_PER_REGION = 128
RESIDENTS_PER_SHARD = 2**16
VISITORS_PER_LANE = 2**17

_KMEANS_ITERATIONS = 8
_PAIRS_PER_BATCH = 2**19
_COLUMNS_PER_GROUP = 16
_ROUTED_POINT_SCHEMA = "point_id bigint, digest bigint, point array<double>, task int, resides boolean, asks boolean"


@dataclass(frozen=True)
class VoronoiRegions:
    """A Voronoi partition of the space, with one region per centroid."""

    centres: np.ndarray

    @classmethod
    def fit(cls, points: DistinctPoints, k: int) -> Self:
        """Run k-means on a bounded sample, dropping sparse regions so each point has k neighbours in its own region."""
        n_regions = min(
            max(math.ceil(points.n_candidates / POINTS_PER_REGION), MIN_REGIONS),
            MAX_REGIONS,
        )
        sample_df = points.table.where(
            pmod("digest", points.n_candidates) < n_regions * SAMPLES_PER_REGION
        )
        sample = vectors_to_matrix(
            sample_df.select("digest", "point").toArrow().sort_by("digest")["point"]
        )
        regions = cls(sample[:n_regions])
        for _ in range(_KMEANS_ITERATIONS):
            assignments = regions.nearest(sample, 1)[:, 0]
            regions = cls(
                np.array(
                    [
                        sample[assignments == region].mean(axis=0)
                        for region in np.unique(assignments)
                    ]
                )
            )
        sizes = regions.traffic(sample, 1)[0]
        return cls(regions.centres[sizes >= min(2 * k, sizes.max())])

    def nearest(self, points: np.ndarray, n_regions: int) -> np.ndarray:
        """Return each point's nearest regions, ordered by distance. The first is its assigned region."""
        return np.vstack(
            [
                _smallest_k_indices(sq_distances, n_regions)
                for _, sq_distances in _iter_approx_squared_distances(
                    points, self.centres
                )
            ]
        )

    def traffic(self, points: np.ndarray, visits: int) -> np.ndarray:
        """Count the points assigned to each region (row 0) and the queries visiting it (row 1)."""
        visited = self.nearest(points, visits)
        return np.array(
            [
                np.bincount(region_ids, minlength=len(self.centres))
                for region_ids in (visited[:, 0], visited.ravel())
            ]
        )

    def visits_needed(
        self,
        blocks: MatrixBlocks,
        probes: np.ndarray,
        radii: np.ndarray,
        target_recall: float,
    ) -> int:
        """Return the fewest regions the probes must visit to find `target_recall` of the other points within `radii`."""
        ranks = self.nearest(probes, len(self.centres)).argsort(axis=1)

        def count_hits_by_rank(block: np.ndarray) -> np.ndarray:
            point_idx, probe_idx = np.nonzero(
                np.vstack(
                    [
                        sq_distances <= radii**2
                        for _, sq_distances in _iter_approx_squared_distances(
                            block, probes
                        )
                    ]
                )
            )
            return np.bincount(
                ranks[probe_idx, self.nearest(block, 1)[point_idx, 0]],
                minlength=len(self.centres),
            )

        cumulative_hits = (
            blocks.fold(partial(sum_in_strips, count_hits_by_rank), np.add).cumsum()
            - len(probes)
        ).clip(0)
        return (
            int(
                np.argmax(
                    cumulative_hits >= min(target_recall, 1) * cumulative_hits[-1]
                )
            )
            + 1
        )


def search_regions(
    points: DistinctPoints, k: int, probes: np.ndarray, radii: np.ndarray, recall: float
) -> DataFrame:
    """Return one `NEIGHBOUR_LIST_SCHEMA` row per query and visited shard, with the k nearest candidates in it.

    `radii` holds each probe's exact distance to its k-th nearest neighbour.
    """
    points_df = points.table.select(
        "point_id", "digest", col("point").cast("array<double>")
    )
    regions = VoronoiRegions.fit(points._replace(table=points_df), k)
    blocks = MatrixBlocks(points_df.select("point"))
    visits = regions.visits_needed(blocks, probes, radii, recall)
    candidate_counts, query_counts = blocks.fold(
        partial(regions.traffic, visits=visits), np.add
    )
    shard_counts = candidate_counts // RESIDENTS_PER_SHARD + 1
    lane_counts = query_counts // VISITORS_PER_LANE + 1
    task_counts = shard_counts * lane_counts
    first_task = task_counts.cumsum() - task_counts

    def route_points(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            digests = batch["digest"].to_numpy()
            for visit, region in enumerate(
                regions.nearest(vectors_to_matrix(batch["point"]), visits).T
            ):
                for offset in range(task_counts[region].max()):
                    shard, lane = np.divmod(offset, lane_counts[region])
                    is_candidate = (shard == digests % shard_counts[region]) & (
                        visit == 0
                    )
                    is_query = (lane == (digests >> 32) % lane_counts[region]) & (
                        shard < shard_counts[region]
                    )
                    routing_columns = [
                        (first_task[region] + offset).astype(np.int32),
                        is_candidate,
                        is_query,
                    ]
                    names = [*batch.column_names, "task", "resides", "asks"]
                    yield pa.record_batch(
                        [*batch.columns, *routing_columns], names=names
                    ).filter(is_candidate | is_query)

    routed_df = points_df.mapInArrow(route_points, _ROUTED_POINT_SCHEMA)
    return apply_in_groups(
        routed_df,
        "task",
        int(task_counts.sum()),
        lambda group: _search_task(group, k),
        NEIGHBOUR_LIST_SCHEMA,
    )


def _search_task(group: pa.Table, k: int) -> pa.Table:
    points = vectors_to_matrix(group["point"])
    ids = group["point_id"].to_numpy()
    order = group["digest"].to_numpy().argsort()
    query_idx, candidate_idx = (
        order[group[role].to_numpy()[order]] for role in ("asks", "resides")
    )
    k = min(k, len(candidate_idx))
    nearest = np.empty((len(query_idx), k), np.int64)
    distances = np.empty((len(query_idx), k))
    for chunk, sq_distances in (
        _iter_approx_squared_distances(points[query_idx], points[candidate_idx])
        if k
        else ()
    ):
        nearest[chunk] = candidate_idx[_smallest_k_indices(sq_distances, k)]
        diffs = points[nearest[chunk]] - points[query_idx[chunk], np.newaxis]
        distances[chunk] = np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs))
    is_new = np.ones(nearest.size, bool)
    return pa.table(
        to_neighbour_lists(
            ids[query_idx].repeat(k), ids[nearest].ravel(), distances.ravel(), is_new
        )
    )


def _iter_approx_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the queries with their squared distances to all candidates.

    The output buffer is reused, so each chunk overwrites the previous one.
    """
    origin = np.median(candidates[:SAMPLES_PER_REGION], axis=0)
    centred_candidates = candidates - origin
    right = np.vstack(
        [
            -2 * centred_candidates.T,
            (centred_candidates**2).sum(axis=1),
            np.ones(len(centred_candidates)),
        ]
    )
    chunk_size = max(_PAIRS_PER_BATCH // len(candidates), 1)
    sq_distances = np.empty((min(chunk_size, len(queries)), len(candidates)))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(queries), chunk_size)
    ):
        centred_queries = queries[chunk] - origin
        left = np.column_stack(
            [
                centred_queries,
                np.ones(len(centred_queries)),
                (centred_queries**2).sum(axis=1),
            ]
        )
        yield chunk, np.matmul(left, right, out=sq_distances[: len(centred_queries)])


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's k smallest values, in ascending order of value.

    Columns are pruned in groups, since only the k groups with the smallest minima can contain those values.
    """
    (n_rows, n_columns), n_groups = values.shape, values.shape[1] // _COLUMNS_PER_GROUP
    candidate_idx = np.broadcast_to(np.arange(n_columns), values.shape)
    if n_groups > k:
        n_grouped = n_groups * _COLUMNS_PER_GROUP
        group_minima = (
            values[:, :n_grouped]
            .reshape(n_rows, _COLUMNS_PER_GROUP, n_groups)
            .min(axis=1)
        )
        member_idx = group_minima.argpartition(k - 1, axis=1)[
            :, :k, np.newaxis
        ] + np.arange(0, n_grouped, n_groups)
        candidate_idx = np.hstack(
            [member_idx.reshape(n_rows, -1), candidate_idx[:, n_grouped:]]
        )
        values = np.take_along_axis(values, candidate_idx, axis=1)
    row_idx = np.arange(n_rows)[:, np.newaxis]
    top_k = values.argpartition(k - 1, axis=1)[:, :k]
    return candidate_idx[
        row_idx, top_k[row_idx, values[row_idx, top_k].argsort(axis=1)]
    ]
