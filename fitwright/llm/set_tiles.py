"""Exact Jaccard similarity links within buckets of sets, without materializing a row per pair.

Each bucket is partitioned into tiles of bounded size. A tile computes all its intersection sizes with one product
of incidence matrices, and emits only enough links to span the components they connect. Texts generated from the
same template share many buckets. Such overlapping buckets are merged when processing them separately would cost
more than processing all their members together.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from fitwright.llm.arrays import from_lists, lengths_to_segment_ids, find_run_offsets
from fitwright.llm.batches import map_groups
from fitwright.llm.components import connected_components, contract, add_component_id
from fitwright.llm.stored import LookupTable, materialize
from fitwright.operators.joins import salted_join

# Each side of a tile has about this many sets or shingles, whichever limit is reached first.
TILE_SETS = 2048
SHINGLES_PER_TILE = 2**19

_COLUMNS_AT_ONCE = 2048
# Detecting overlapping buckets takes about as long as processing this many full tiles.
_MIN_TILES_SAVED = 8
# Shuffling a set to a tile costs about as much as 32 set comparisons within the tile.
_BUCKET_COST_SQL = "double(count(*)) * (count_if(asks) + 32)"


def find_spanning_links(
    members: DataFrame, sets: DataFrame, ratio: tuple[int, int]
) -> DataFrame:
    """Return links that connect each query member's component to those of all similar members in its buckets.

    `members` is a materialized table of `bucket`, `id`, `size`, `component` and `asks` (true for query members).
    `sets` has the `shingles` of each `id`. Two sets are similar if their Jaccard similarity is at least `ratio`,
    given as (numerator, denominator).
    """
    total_cost = (
        members.groupBy("bucket")
        .agg(expr(f"{_BUCKET_COST_SQL} AS work"))
        .agg(F.sum("work"))
        .first()[0]
        or 0
    )
    bucket_members = (
        materialize(_merge_overlapping_buckets(members))
        if total_cost > _MIN_TILES_SAVED * TILE_SETS**2
        else members
    )
    load_sql = f"greatest(size / {SHINGLES_PER_TILE}, 1 / {TILE_SETS})"
    grid_exprs = (
        f"ceil(sum(if(asks, {load_sql}, 0))) AS rows",
        f"ceil(sum({load_sql})) AS columns",
    )
    with_grid = LookupTable.of(
        bucket_members.groupBy("bucket").agg(*map(expr, grid_exprs)).where("rows > 0")
    ).join(bucket_members, "bucket")
    queries = with_grid.where("asks").selectExpr(
        "*",
        "true AS is_row",
        "pmod(xxhash64(id), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    candidates = with_grid.selectExpr(
        "*", "false", "explode(sequence(0L, rows - 1))", "pmod(xxhash64(id), columns)"
    )
    assignments = queries.union(candidates).selectExpr(
        "xxhash64(bucket, row, column) AS tile", "is_row", "component", "id"
    )
    tiles = salted_join(assignments, sets, ["id"], "inner").drop("id")
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_groups(
        tiles,
        partial(_find_tile_links, ratio),
        "id bigint, other bigint",
        num_partitions,
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge each cluster of overlapping buckets into a single `bucket` where that lowers the estimated cost."""
    bucket_stats = LookupTable.of(
        members.groupBy("bucket").agg(
            F.min("id").alias("anchor"), expr(f"{_BUCKET_COST_SQL} AS work")
        )
    )
    clusters = connected_components(
        bucket_stats.join(members, "bucket").select("id", "anchor")
    )
    clustered = add_component_id(members, clusters, "id", "cluster")
    deduplicated = materialize(
        clustered.groupBy("cluster", "id", "size", "component").agg(
            bool_or("asks").alias("asks")
        )
    )

    unmerged_costs = add_component_id(
        bucket_stats.table, clusters, "anchor", "cluster"
    ).select("cluster", "work")
    signed_costs = unmerged_costs.union(
        deduplicated.groupBy("cluster").agg(-expr(_BUCKET_COST_SQL))
    ).groupBy("cluster")
    clusters_to_merge = LookupTable.of(
        signed_costs.agg(F.sum("work").alias("saved"))
        .where("saved > 0")
        .select("cluster")
    )
    merged = clusters_to_merge.join(deduplicated, "cluster", "semi").withColumnRenamed(
        "cluster", "bucket"
    )
    return merged.unionByName(
        clusters_to_merge.join(clustered, "cluster", "anti").select(merged.columns)
    )


def _find_tile_links(
    ratio: tuple[int, int],
    tiles: pa.Array,
    is_row: pa.Array,
    components: pa.Array,
    sets: pa.Array,
) -> tuple:
    (numerator, denominator), links = ratio, [np.empty((2, 0), np.int64)]
    is_row, components, sizes = (
        is_row.to_numpy(zero_copy_only=False),
        components.to_numpy(),
        from_lists(sets)[1],
    )
    for start, end in pairwise(find_run_offsets(tiles.to_numpy())):
        rows, columns = (
            start + np.flatnonzero(is_row[start:end] == side) for side in (True, False)
        )
        intersections = _count_intersections(sets.take(rows), sets.take(columns))
        is_similar = (
            denominator + numerator
        ) * intersections >= numerator * np.add.outer(
            sizes[rows], sizes[columns], dtype=np.int64
        )
        row_idx, column_idx = (
            is_similar & (components[rows, np.newaxis] != components[columns])
        ).nonzero()
        links.append(
            contract(components[rows[row_idx]], components[columns[column_idx]])
        )
    return tuple(np.hstack(links))


def _count_intersections(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of intersection sizes between the shingle sets in `left` and those in `right`."""
    shingles, lengths = from_lists(pa.concat_arrays([left, right]))
    order = np.argsort(shingles)
    set_ids = lengths_to_segment_ids(lengths)[order]
    shingle_ids = lengths_to_segment_ids(np.diff(find_run_offsets(shingles[order])))
    total_counts = np.bincount(shingle_ids)
    left_counts = np.bincount(shingle_ids, set_ids < len(left))
    # A shingle that is in every set, or missing from one side, needs no column in the incidence matrix.
    needs_column = (
        (0 < left_counts) & (left_counts < total_counts) & (total_counts < len(lengths))
    )
    set_ids = set_ids[needs_column[shingle_ids]]
    column_ids = lengths_to_segment_ids(total_counts[needs_column])

    intersections = np.full(
        (len(left), len(right)), np.count_nonzero(total_counts == len(lengths))
    )
    for start, end in pairwise(find_run_offsets(column_ids // _COLUMNS_AT_ONCE)):
        chunk_columns = column_ids[start:end] % _COLUMNS_AT_ONCE
        incidence = np.zeros((len(lengths), chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], chunk_columns] = 1
        intersections += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int16
        )
    return intersections
