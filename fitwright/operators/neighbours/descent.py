"""NN-Descent: refine neighbour lists by checking neighbours of neighbours (Dong, Charikar and Li 2011).

A point's neighbourhood (`circle`) is its neighbour list plus its reverse neighbours (`askers`), the points
that list it. Each round runs a local join within every neighbourhood. Only pairs with a member that is new
since the last round are compared, and neighbourhoods with no new member are skipped, so rounds get cheaper
as the lists converge.

Hub points have very many reverse neighbours. To avoid skew, these are counted and hashed into salt buckets
(`lane`), each of which forms a separate neighbourhood with the hub's list. Neighbourhood size, and therefore
task size, does not grow with the table.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    count_if,
    explode,
    expr,
    lit,
    xxhash64,
)

from fitwright.operators.blocks import Batches, vectors_to_matrix
from fitwright.operators.frames import apply_in_cogroups
from fitwright.operators.joins import (
    broadcast_or_salted_join,
    measure_size_bytes,
    salted_join,
)
from fitwright.sources.scratch import checkpoint, checkpoint_to_parquet

# Each list is sorted by ascending distance and includes the point itself.
NEIGHBOUR_LIST_SCHEMA = "point_id bigint, neighbours array<bigint>, distances array<double>, is_new array<boolean>"

REVERSE_NEIGHBOURS_PER_SALT = 64
VALUES_PER_TASK = 2**23
_VALUES_PER_BATCH = 2**17


def merge_neighbour_lists(neighbour_lists: DataFrame, width: int) -> DataFrame:
    """Merge each point's lists, keeping the `width` nearest. An entry is new unless any list marks it as old."""
    # Set the partition count explicitly, since Spark would coalesce partitions by size rather than compute cost.
    num_partitions = int(
        neighbour_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_lists = neighbour_lists.repartition(
        num_partitions, "point_id"
    ).sortWithinPartitions("point_id")
    return sorted_lists.mapInArrow(
        partial(_merge_sorted_batches, width), NEIGHBOUR_LIST_SCHEMA
    )


def run_descent_round(
    neighbour_lists: DataFrame, points: DataFrame, dimensions: int, width: int
) -> DataFrame:
    """Run one round and return the checkpointed lists. `points` is a materialised table of `point_id` and `point`."""
    members, num_tasks = build_neighbourhoods(neighbour_lists, dimensions, width)
    radii = neighbour_lists.selectExpr(
        "point_id", f"nvl(get(distances, {width - 1}), double('inf')) AS radius"
    )
    points_with_radii = points.select("point_id", "point").join(
        radii.hint("merge"), "point_id"
    )
    # Shuffle each point to a task only once, even if it is in several of that task's neighbourhoods.
    points_by_task = salted_join(
        members.select("task", "point_id").distinct(),
        points_with_radii,
        ["point_id"],
        "inner",
        num_tasks,
    )
    candidate_lists = apply_in_cogroups(
        members,
        points_by_task,
        "task",
        num_tasks,
        partial(_run_local_join, width),
        NEIGHBOUR_LIST_SCHEMA,
    )
    existing_lists = neighbour_lists.withColumn(
        "is_new", array_repeat(lit(False), F.size("neighbours"))
    )
    return checkpoint_to_parquet(
        merge_neighbour_lists(existing_lists.union(candidate_lists), width),
        "neighbour-lists",
    )


def build_neighbourhoods(
    neighbour_lists: DataFrame, dimensions: int, width: int
) -> tuple[DataFrame, int]:
    """Return `task`, `circle`, `point_id` and `is_new` for neighbourhoods with a new member, and the task count."""
    edges = neighbour_lists.selectExpr(
        "point_id AS owner", "inline(arrays_zip(neighbours, is_new)) AS (entry, is_new)"
    )
    bidirectional_edges = edges.selectExpr(
        "stack(2, owner, entry, false, entry, owner, true) AS (via, point_id, asks)",
        "is_new",
    )
    point_stats = bidirectional_edges.groupBy("via").agg(
        count_if("asks").alias("askers"), bool_or("is_new").alias("has_news")
    )
    active_points = checkpoint(point_stats.where("has_news").drop("has_news"))
    num_salts_sql = f"greatest(ceil(askers / {REVERSE_NEIGHBOURS_PER_SALT}), 1)"
    num_members = (
        active_points.selectExpr(f"sum(askers + {width} * {num_salts_sql})").first()[0]
        or 0
    )
    parallelism = neighbour_lists.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(num_members * dimensions / VALUES_PER_TASK))

    salts_sql = f"if(asks, array(pmod(xxhash64(point_id), {num_salts_sql})), sequence(0L, {num_salts_sql} - 1))"
    members = (
        broadcast_or_salted_join(
            bidirectional_edges,
            active_points,
            ["via"],
            measure_size_bytes(active_points),
            "inner",
        )
        .withColumn("lane", explode(expr(salts_sql)))
        .withColumn("circle", xxhash64("via", "lane"))
    )
    return (
        members.selectExpr(
            f"int(pmod(circle, {num_tasks})) AS task", "circle", "point_id", "is_new"
        ),
        num_tasks,
    )


def to_neighbour_lists(
    point_ids: np.ndarray, *entry_arrays: np.ndarray
) -> pa.RecordBatch:
    """Build `NEIGHBOUR_LIST_SCHEMA` rows from flat neighbour, distance and `is_new` arrays sorted by point ID."""
    run_starts = np.flatnonzero(_is_run_start(point_ids))
    offsets = np.append(run_starts, len(point_ids)).astype(np.int32)
    columns = [
        point_ids[run_starts],
        *(pa.ListArray.from_arrays(offsets, values) for values in entry_arrays),
    ]
    return pa.record_batch(
        columns, names=["point_id", "neighbours", "distances", "is_new"]
    )


def _run_local_join(width: int, members: pa.Table, places: pa.Table) -> pa.Table:
    """Return each point's `width` nearest candidates within its radius, across one task's neighbourhoods."""
    places = places.sort_by("point_id")
    ids = places["point_id"].to_numpy()
    points = vectors_to_matrix(places["point"])
    radii = places["radius"].to_numpy()
    pair_keys = np.sort(
        np.concatenate(
            [
                _find_candidate_pairs(points, radii, *batch)
                for batch in _batch_neighbourhoods_by_size(members, ids)
            ]
        )
    )
    point_idx, neighbour_idx = np.divmod(pair_keys[_is_run_start(pair_keys)], len(ids))

    distances = np.empty(len(point_idx))
    batch_size = _VALUES_PER_BATCH // points.shape[1] + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(point_idx), batch_size)
    ):
        diffs = points.take(point_idx[batch], axis=0) - points.take(
            neighbour_idx[batch], axis=0
        )
        distances[batch] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    top_k = _top_k_indices_per_point(point_idx, distances, width)
    return pa.table(
        to_neighbour_lists(
            ids[point_idx[top_k]],
            ids[neighbour_idx[top_k]],
            distances[top_k],
            np.ones(len(top_k), bool),
        )
    )


def _batch_neighbourhoods_by_size(
    members: pa.Table, ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized neighbourhoods, one per row, as member indices into `ids` and `is_new` flags."""
    neighbourhood_idx = (
        members["circle"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    member_keys = neighbourhood_idx * len(ids) + ids.searchsorted(
        members["point_id"].to_numpy()
    )
    # Mutual neighbours appear twice in a neighbourhood. Deduplicate in favour of the old entry: if either
    # direction is old, the point has already been compared with the old members.
    member_keys, is_new = np.divmod(
        np.sort(2 * member_keys + members["is_new"].to_numpy()), 2
    )
    is_first = _is_run_start(member_keys)
    (neighbourhood_idx, rows), is_new = np.divmod(
        member_keys[is_first], len(ids)
    ), is_new[is_first].astype(bool)
    sizes = np.bincount(neighbourhood_idx)
    starts = sizes.cumsum() - sizes
    for size in np.unique(sizes):
        member_idx = starts[sizes == size, np.newaxis] + np.arange(size)
        for batch in np.array_split(
            member_idx, member_idx.size * size // _VALUES_PER_BATCH + 1
        ):
            yield rows[batch], is_new[batch]


def _find_candidate_pairs(
    points: np.ndarray, radii: np.ndarray, rows: np.ndarray, is_new: np.ndarray
) -> np.ndarray:
    """Return `point * len(points) + neighbour` for each new pair whose neighbour is within the point's radius."""
    centred = points[rows] - points[rows[:, :1]]
    half_squared_norms = np.einsum("ijk,ijk->ij", centred, centred) / 2
    products = (
        centred @ np.ascontiguousarray(centred.mT) - half_squared_norms[:, np.newaxis]
    )
    is_close = products > (half_squared_norms - radii[rows] ** 2 / 2)[..., np.newaxis]
    is_close &= (is_new[..., np.newaxis] | is_new[:, np.newaxis]) & ~np.eye(
        rows.shape[1], dtype=bool
    )
    neighbourhood_idx, point_idx, neighbour_idx = np.unravel_index(
        np.flatnonzero(is_close), is_close.shape
    )
    return (
        rows[neighbourhood_idx, point_idx] * len(points)
        + rows[neighbourhood_idx, neighbour_idx]
    )


def _merge_sorted_batches(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge the lists in batches sorted by point ID.

    A batch's last point may continue in the next batch, so its list is carried over, already truncated to `width`.
    """
    carry_over = []
    for batch in filter(len, batches):
        ids, *columns = pa.concat_batches([*carry_over, batch]).columns
        neighbours, distances, is_new = (
            column.flatten().to_numpy(zero_copy_only=False) for column in columns
        )
        point_ids = np.repeat(ids.to_numpy(), columns[0].value_lengths().to_numpy())
        neighbour_codes = pa.array(neighbours).dictionary_encode().indices.to_numpy()
        pair_keys = _is_run_start(point_ids).cumsum() * len(point_ids) + neighbour_codes
        order = np.argsort(2 * pair_keys + is_new)
        order = order[_is_run_start(pair_keys[order])]
        top_k = order[
            _top_k_indices_per_point(
                point_ids[order], distances[order], width, neighbours[order]
            )
        ]
        merged_lists = to_neighbour_lists(
            point_ids[top_k], neighbours[top_k], distances[top_k], is_new[top_k]
        )
        yield merged_lists[:-1]
        carry_over = [merged_lists[-1:].cast(batch.schema)]
    yield from carry_over


def _top_k_indices_per_point(
    point_ids: np.ndarray, distances: np.ndarray, width: int, *tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the indices of each point's `width` nearest entries, nearest first. `point_ids` must be sorted."""
    order = np.lexsort((*tiebreakers, distances, point_ids))
    positions = np.arange(len(point_ids))
    return order[
        positions - np.maximum.accumulate(positions * _is_run_start(point_ids)) < width
    ]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )
