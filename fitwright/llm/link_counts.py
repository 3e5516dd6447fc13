"""Compute exact links, components and link counts from candidate edges without materializing dense clusters.

Uncertain candidates are verified on their full vectors, and links between regular nodes are counted from the
remaining edges. A crowded (high-degree) node has too many links to enumerate, but all of them lie within its
candidate component, or `reach`, so it is compared with that whole component in tiles. Each tile emits only counts,
plus a bridge edge wherever a link reconnects two components that were split by removing a false positive.
"""

from dataclasses import replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if, lit, xxhash64

from fitwright.llm.arrays import find_run_offsets
from fitwright.llm.batches import map_batches, map_groups
from fitwright.llm.components import connected_components, contract, add_component_id
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.vectors import to_unit_matrix
from fitwright.operators.joins import salted_join

TILE_SIDE = 1024

# Rows with `node = joined` hold partial counts. All other rows are bridge edges between components, with zero counts.
_LINK_COUNTS_SCHEMA = "node bigint, joined bigint, nodes bigint, vectors bigint"


class VerifiedLinks(NamedTuple):
    """The verified `edges`, the connected `components` of all links, and the link `counts` per linked `node`.

    In `counts`, `linked_nodes` is the number of neighbors and `linked_vectors` the number of vectors they represent.
    """

    edges: DataFrame
    components: LookupTable
    counts: LookupTable


def verify_links(
    nodes: DataFrame, candidates: DataFrame, crowded_ids: LookupTable, threshold: float
) -> VerifiedLinks:
    """Verify the materialized `candidates` (`id`, `other` and a `sure` flag) against the similarity threshold.

    `nodes` has `id`, `vector` and `copies`. Every link with an endpoint outside `crowded_ids` must appear exactly
    once in `candidates`. Two linked crowded nodes only need a path of candidate edges through crowded nodes.
    """
    edges = candidates.drop("sure")
    false_positives = _find_false_positives(
        nodes, candidates.where("NOT sure"), threshold
    )
    if false_positives:
        edges = false_positives.join(edges, ["id", "other"], "anti", hot_keys=False)
    components = connected_components(edges)
    rejected_crowded_edges = (
        crowded_ids
        and false_positives
        and LookupTable.of(
            _join_both_endpoints(false_positives.table, crowded_ids, "semi")
        )
    )

    partial_counts = _count_edge_links(
        nodes,
        _join_both_endpoints(edges, crowded_ids, "anti") if crowded_ids else edges,
    )
    if crowded_ids:
        candidate_components = (
            connected_components(components.table.union(rejected_crowded_edges.table))
            if rejected_crowded_edges
            else components
        )
        partial_counts = partial_counts.union(
            _count_crowded_links(
                nodes, crowded_ids, components, candidate_components, threshold
            )
        )
    agg_exprs = F.sum("nodes").alias("linked_nodes"), F.sum("vectors").alias(
        "linked_vectors"
    )
    totals = LookupTable.of(partial_counts.groupBy("node", "joined").agg(*agg_exprs))
    if rejected_crowded_edges:
        bridges = totals.table.where("node != joined").select("node", "joined")
        components = connected_components(components.table.union(bridges))
    return VerifiedLinks(
        edges,
        components,
        replace(totals, table=totals.table.where("node = joined").drop("joined")),
    )


def _find_false_positives(
    nodes: DataFrame, pairs: DataFrame, threshold: float
) -> LookupTable | None:
    """Return the pairs whose double-precision cosine similarity is below the threshold."""
    if not (num_pairs := pairs.count()):
        return None
    for endpoint in "id", "other":
        pairs = salted_join(
            pairs,
            nodes.select("id", "vector").toDF(endpoint, f"{endpoint}_vector"),
            [endpoint],
            "inner",
            num_pairs,
        )

    def filter_below_threshold(
        ids: pa.Array, other_ids: pa.Array, *vectors: pa.Array
    ) -> tuple:
        left, right = (
            to_unit_matrix(side, max(map(_longest, vectors))) for side in vectors
        )
        is_below_threshold = pa.array(np.einsum("ij,ij->i", left, right) < threshold)
        return ids.filter(is_below_threshold), other_ids.filter(is_below_threshold)

    return LookupTable.of(
        map_batches(
            pairs.drop("sure"), filter_below_threshold, "id bigint, other bigint"
        )
    )


def _join_both_endpoints(edges: DataFrame, ids: LookupTable, how: str) -> DataFrame:
    return ids.named("other").join(ids.join(edges, "id", how), "other", how)


def _count_edge_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, id, other, other, id) AS (node, id)")
    weighted_edges = LookupTable.of(
        nodes.where("copies > 1").select("id", "copies")
    ).join(directed_edges, "id", "left")
    return weighted_edges.selectExpr(
        "node", "node AS joined", "1L AS nodes", "nvl(copies, 1) AS vectors"
    )


def _count_crowded_links(
    nodes: DataFrame,
    crowded_ids: LookupTable,
    components: LookupTable,
    candidate_components: LookupTable,
    threshold: float,
) -> DataFrame:
    """Return partial counts for both endpoints of every link that involves a crowded node."""
    crowded_flags = LookupTable(
        crowded_ids.table.withColumn("crowded", lit(True)), 2 * crowded_ids.size
    )
    flagged_nodes = crowded_flags.join(nodes, "id", "left", hot_keys=False).fillna(
        False, ["crowded"]
    )
    labeled_nodes = add_component_id(flagged_nodes, candidate_components, "id", "reach")
    grid_shapes = labeled_nodes.groupBy("reach").agg(
        ceil(count_if("crowded") / TILE_SIDE).alias("rows"),
        ceil(count("*") / TILE_SIDE).alias("columns"),
    )
    reachable_nodes = LookupTable.of(grid_shapes.where("rows > 0")).join(
        labeled_nodes, "reach"
    )
    members = materialize(
        add_component_id(reachable_nodes, components, "id", "component")
    )
    queries = members.where("crowded").selectExpr(
        "*",
        "true AS asks",
        "pmod(xxhash64(id), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    targets = members.selectExpr(
        "*", "false", "explode(sequence(0L, rows - 1))", "pmod(xxhash64(id), columns)"
    )
    tile_id = xxhash64("reach", "row", "column").alias("tile")
    tiles = queries.union(targets).select(
        tile_id, "asks", "crowded", "id", "component", "copies", "vector"
    )
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_groups(
        tiles,
        partial(_count_tile_links, threshold),
        _LINK_COUNTS_SCHEMA,
        num_partitions,
    )


def _count_tile_links(threshold: float, *columns: pa.Array) -> list[np.ndarray]:
    tile_ids, is_query, is_crowded, ids, components, copies = (
        column.to_numpy(zero_copy_only=False) for column in columns[:-1]
    )
    unit_vectors = to_unit_matrix(columns[-1], _longest(columns[-1]))
    weights = np.column_stack([np.ones_like(copies), copies])
    counts, bridges = np.zeros_like(weights), []
    for start, end in pairwise(find_run_offsets(tile_ids)):
        rows = np.arange(start, end)
        queries = rows[is_query[rows]]
        targets = rows[~is_query[rows]]
        is_linked = (unit_vectors[queries] @ unit_vectors[targets].T >= threshold) & (
            ids[queries, None] != ids[targets]
        )
        counts[queries] = is_linked @ weights[targets]
        # Skip crowded targets to avoid double counting: their links are counted in the tiles where they are queries.
        counts[targets] = (is_linked & ~is_crowded[targets]).T @ weights[queries]
        query_idx, target_idx = np.nonzero(
            is_linked & (components[queries, None] != components[targets])
        )
        bridges.append(
            contract(components[queries[query_idx]], components[targets[target_idx]])
        )
    has_links, (bridge_src, bridge_dst) = counts[:, 0] > 0, contract(
        *np.hstack(bridges)
    )
    outputs = (ids[has_links], ids[has_links], *counts[has_links].T), (
        bridge_src,
        bridge_dst,
        *np.zeros((2, len(bridge_src)), np.int64),
    )
    return [np.concatenate(parts) for parts in zip(*outputs)]


def _longest(vectors: pa.Array) -> int:
    return vectors.value_lengths().to_numpy().max()
