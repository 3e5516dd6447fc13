"""Build a cosine similarity graph of the edges above a threshold using NN-descent (Dong et al., 2011).

Nodes are only compared within cells (buckets), whose members become candidate neighbours of each other.
Random-hyperplane LSH initialises the neighbour lists. Each node whose list improved then forms a cell with its
neighbours and reverse neighbours, which joins neighbours of neighbours. A list holds the node's links (neighbours
above the threshold) and a few neighbours below the threshold to guide the search. Its capacity grows when it
fills up with links. `recall_audit` provides the stopping criterion.

A node whose list would exceed the maximum capacity is marked as crowded. It then stores only enough links
to keep its component connected, and `link_counts` computes its exact link count.

Vectors are shuffled in quantised form (see `direction_codes`), so the stored links are pairs that may be above
the threshold. Borderline pairs are verified against the full vectors at the end.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    xxhash64,
)

from fitwright.llm.arrays import (
    from_lists,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from fitwright.llm.batches import map_batches, map_groups
from fitwright.llm.direction_codes import (
    CosineBounds,
    decode_directions,
    encode_directions,
)
from fitwright.llm.link_counts import verify_links
from fitwright.llm.recall_audit import RecallAudit
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.vectors import to_unit_matrix
from fitwright.operators.blocks import matrix_to_vectors
from fitwright.operators.frames import apply_in_cogroups

# Larger cells are split into parts of about this size. Each pair of parts (a tile) is compared independently.
CELL_PART = 1024
VALUES_PER_TASK = 2**23
# A full neighbour list is resized to this multiple of its candidate link count.
LIST_GROWTH_FACTOR = 4

_COSINE_BATCH_SIZE = 2**17
_NEIGHBOUR_LISTS_SCHEMA = "id bigint, capacity bigint, links int, neighbours array<bigint>, cosines array<float>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentSettings:
    """Parameters of the NN-descent search.

    `neighbours` is the initial list capacity, and a node that needs more than `most_room` is marked as crowded.
    The initial LSH cells hold about `seed_cell` nodes and co-locate a fraction `seed_recall` of the pairs at the
    threshold. The search runs until an audit of `audit_probes` nodes reaches `target_recall`, or until an iteration
    finds less than a fraction `least_gain` of the missing links. If the target is missed, the search is reseeded
    with twice as many hyperplanes. After `attempts` attempts, it falls back to a tiled all-pairs comparison.
    """

    threshold: float = 0.95
    neighbours: int = 16
    most_room: int = 256
    seed_cell: int = 1024
    seed_recall: float = 0.85
    target_recall: float = 0.999
    audit_probes: int = 512
    least_gain: float = 0.5
    attempts: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.neighbours, self.seed_cell, self.audit_probes, self.attempts
        fractions = (
            self.threshold,
            self.seed_recall,
            self.target_recall,
            self.least_gain,
        )
        if not (
            0 < min(fractions) <= max(fractions) < 1 <= min(sizes)
            and self.neighbours <= self.most_room
        ):
            raise ValueError(f"Not a usable search: {self}")


@dataclass(frozen=True)
class ThresholdGraph:
    """Search result: `edges`, connected `components`, per-node link `counts` and audited `recall`.

    `edges` holds links with `id` > `other`: all those between non-crowded nodes, and a subset for crowded nodes.
    `recall` is the minimum of the recall on the planted links and the recall on the probes' true links.
    """

    edges: DataFrame
    components: LookupTable
    counts: LookupTable
    recall: float


def build_threshold_graph(
    nodes: DataFrame, settings: NNDescentSettings
) -> ThresholdGraph:
    """Build the graph from materialised `nodes` with a unique `id`, a finite non-zero `vector` and a `copies` count."""
    search = _NNDescentSearch(nodes, settings)
    for attempt in range(settings.attempts):
        search.compare(search.hyperplane_cells(attempt))
        search.refine()
        if search.planted_recall >= settings.target_recall:
            graph = search.result()
            if graph.recall >= settings.target_recall:
                return graph
    log.warning(
        "%d attempts fall short of the recall, so all nodes are compared.",
        settings.attempts,
    )
    search.compare(search.nodes.selectExpr("0L AS cell", "id"))
    return search.result()


class _NNDescentSearch:
    """Search state. `graph` has one row per node or decoy, with neighbours sorted nearest first, so links lead."""

    def __init__(self, nodes: DataFrame, settings: NNDescentSettings):
        self.count, self.width = nodes.selectExpr(
            "count(*)", "nvl(max(size(vector)), 1)"
        ).first()
        # Materialised tables are read repeatedly, so partition by data size, not by the shuffle partition count.
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            parallelism, math.ceil(self.count * self.width / VALUES_PER_TASK)
        )
        self.given = nodes.coalesce(self.tasks)
        self.descent = settings
        self.steps = 0
        self.planted_recall = 0.0
        vectors = self.given.select("id", "vector")
        self.audit = RecallAudit(
            vectors,
            self.width,
            settings.threshold,
            settings.audit_probes,
            settings.seed,
        )
        self.vectors = vectors.union(self.audit.decoys.coalesce(1))
        self.nodes, self.band = _encode_nodes(self.vectors, self.width, settings)
        self.lists = _NeighbourListOps(
            settings, self.width, self.band.possible, self.audit.decoy_ids
        )
        self.is_crowded = col("capacity") > settings.most_room
        empty_lists = (
            "CAST(array() AS array<bigint>) AS neighbours",
            "CAST(array() AS array<float>) AS cosines",
        )
        self.graph = self.nodes.selectExpr(
            "id", f"{settings.neighbours}L AS capacity", "0 AS links", *empty_lists
        )

    def hyperplane_cells(self, attempt: int) -> DataFrame:
        """Assign nodes to cells in enough LSH tables that a pair at the threshold collides with `seed_recall`.

        That probability only holds for hyperplanes through the origin. These separate fewer unlinked pairs
        when the embeddings are anisotropic, so each table then uses more hyperplanes.
        """
        cosines = self.audit.units @ self.audit.units.T
        median_cosine = max(
            np.median(np.append(cosines[cosines < self.descent.threshold], 0)), 0
        )
        cell_fraction = min(self.descent.seed_cell / max(self.count, 1), 1)
        bits = min(
            math.ceil(math.log(cell_fraction, 1 - math.acos(median_cosine) / math.pi)),
            40,
        )
        p_collide = (1 - math.acos(self.descent.threshold) / math.pi) ** bits
        n_tables = (
            math.ceil(
                2**attempt
                * math.log1p(-self.descent.seed_recall)
                / math.log1p(-p_collide)
            )
            if bits
            else 1
        )
        width = self.width
        planes = np.random.default_rng([self.descent.seed, attempt]).standard_normal(
            (width, n_tables * bits)
        )

        def assign_cells(ids: pa.Array, vectors: pa.Array) -> tuple:
            sign_bits = (to_unit_matrix(vectors, width) @ planes > 0).reshape(
                len(ids), n_tables, bits
            )
            return ids, matrix_to_vectors(
                sign_bits @ (1 << np.arange(bits)) + (np.arange(n_tables) << bits)
            )

        node_cells = materialize(
            map_batches(self.vectors, assign_cells, "id bigint, cells array<bigint>")
        )
        return node_cells.selectExpr("explode(cells) AS cell", "id")

    def neighbour_cells(self, nodes: DataFrame) -> DataFrame:
        """Build each node's cell from its neighbours and reverse neighbours, downsampling long lists.

        All nodes sample by the same hash, so a dense cluster is compared in the cells of a few members, not all.
        """
        self.steps += 1
        ranked = f"array_sort(transform(neighbours, (other, i) -> (i >= links, xxhash64({self.steps}, other), other)))"
        sample_size = f"greatest(2, int({self.descent.neighbours**2} / greatest(size(neighbours), 1)))"
        sample_expr = f"if(size(neighbours) <= {sample_size}, neighbours, slice({ranked}.other, 1, {sample_size}))"
        sampled = materialize(nodes.selectExpr("id", f"{sample_expr} AS others"))
        edges = sampled.selectExpr("id", "explode(others) AS other")
        return edges.selectExpr("stack(2, other, id, id, other) AS (cell, id)").union(
            sampled.select("id", "id")
        )

    def compare(self, cells: DataFrame) -> None:
        """Compare the members of each cell pairwise and merge the resulting candidates into the neighbour lists."""
        assignments, n_tasks = self._seats(cells)
        is_full = (
            f"size(neighbours) >= least(capacity, links + {self.descent.neighbours})"
        )
        limits = self.graph.selectExpr(
            "id", "capacity", f"if({is_full}, element_at(cosines, -1), -2F) AS bar"
        )
        # Shuffle each code once per task, even if the node is in several of that task's tiles.
        node_tasks = assignments.groupBy("id").agg(collect_set("task").alias("task"))
        node_states = node_tasks.join(limits.hint("merge"), "id").join(
            self.nodes.hint("merge"), "id"
        )
        members = node_states.withColumn("task", explode("task"))
        proposals = apply_in_cogroups(
            assignments,
            members,
            "task",
            n_tasks,
            self.lists.propose,
            _NEIGHBOUR_LISTS_SCHEMA,
        )

        combined = self.graph.select(proposals.columns).union(proposals)
        merged = map_groups(
            combined,
            self.lists.merge,
            f"{_NEIGHBOUR_LISTS_SCHEMA}, improved boolean, gained_link boolean",
        )
        self.graph = materialize(merged).coalesce(self.tasks)
        self.planted_recall = self.audit.planted_recall(
            self.graph.where(~self.is_crowded)
        )

    def _seats(self, cells: DataFrame) -> tuple[DataFrame, int]:
        """Return the `task`, `tile` and `side` assignments of every `id` in the cells, and the number of tasks."""
        sizes = (
            cells.groupBy("cell")
            .count()
            .withColumn("parts", ceil(col("count") / CELL_PART))
        )
        n_assignments, max_parts = sizes.selectExpr(
            "nvl(sum(count * parts), 0)", "nvl(max(parts), 1)"
        ).first()
        if max_parts > 1:
            cells = (
                LookupTable.of(sizes.where("parts > 1").drop("count"))
                .join(cells, "cell", "left")
                .fillna(1, ["parts"])
            )
        else:
            cells = cells.selectExpr("*", "1L AS parts")
        tiled = cells.selectExpr(
            "*",
            "pmod(xxhash64(id), parts) AS own",
            "explode(sequence(0L, parts - 1)) AS met",
        )
        tiled = tiled.withColumn(
            "tile", xxhash64("cell", least("own", "met"), greatest("own", "met"))
        )
        n_values = n_assignments * (self.width + self.descent.neighbours)
        n_tasks = max(
            cells.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_values / VALUES_PER_TASK),
        )
        task_expr = f"int(pmod(tile, {n_tasks})) AS task"
        side_expr = "int(sign(own - met)) AS side"
        return tiled.selectExpr(task_expr, "tile", side_expr, "id"), n_tasks

    def refine(self) -> None:
        """Iteratively join neighbours of neighbours for every list that improved, even if only below the threshold.

        Stops early when an iteration finds too few of the missing links. Once the planted recall reaches the target,
        only nodes that gained a link and have at least one other stay active, which completes the clusters.
        """
        target = self.descent.target_recall
        while True:
            prev_recall = self.planted_recall
            active_filter = "improved"
            if self.steps and prev_recall >= target:
                active_filter = "gained_link AND links > 1"
            nodes = self.graph.where(active_filter).where(~self.is_crowded)
            if not (n_active := nodes.count()):
                return
            self.compare(self.neighbour_cells(nodes))
            log.info(
                "Joining %d lists takes the planted recall from %.4f to %.4f",
                n_active,
                prev_recall,
                self.planted_recall,
            )
            if self.planted_recall < min(
                target, prev_recall + self.descent.least_gain * (1 - prev_recall)
            ):
                return

    def result(self) -> ThresholdGraph:
        """Verify the links found so far and return the graph, excluding decoys."""
        lists = self.graph.where(~self.audit.is_decoy("id"))
        edges = lists.selectExpr(
            "id",
            "inline(slice(arrays_zip(neighbours, cosines), 1, links)) AS (other, cosine)",
        )
        edge_key = greatest("id", "other").alias("id"), least("id", "other").alias(
            "other"
        )
        is_certain = (F.max("cosine") > self.band.sure).alias("sure")
        candidates = materialize(
            edges.where(~self.audit.is_decoy("other"))
            .groupBy(*edge_key)
            .agg(is_certain)
        )
        crowded = LookupTable.of(lists.where(self.is_crowded).select("id"))
        links = verify_links(
            self.given, candidates.coalesce(self.tasks), crowded, self.descent.threshold
        )
        recall = min(
            self.planted_recall,
            self.audit.true_recall(links.counts.table, crowded.table),
        )
        return ThresholdGraph(*links, recall)


def _encode_nodes(
    nodes: DataFrame, width: int, settings: NNDescentSettings
) -> tuple[DataFrame, CosineBounds]:
    """Return a materialised table of `id` and `code`, and the cosine bounds for the largest quantisation error."""

    def encode(ids: pa.Array, vectors: pa.Array) -> tuple:
        return ids, *encode_directions(vectors, width, settings.seed)

    encoded = materialize(
        map_batches(nodes, encode, "id bigint, code binary, error double")
    )
    [max_error] = encoded.selectExpr("nvl(max(error), 0)").first()
    return encoded.drop("error"), CosineBounds.around(
        settings.threshold, max_error, width
    )


@dataclass(frozen=True)
class _NeighbourListOps:
    """Executor-side operations on neighbour lists. A proposal is a list of candidates with a null `links` count."""

    descent: NNDescentSettings
    width: int
    threshold: float
    decoys: range

    def propose(self, assignments: pa.Table, members: pa.Table) -> pa.Table:
        """Return the candidate neighbours and required capacity for the members of a task's tiles."""
        members = members.sort_by("id")
        ids, capacities, cutoffs = (
            members[name].to_numpy() for name in ("id", "capacity", "bar")
        )
        unit_vectors = decode_directions(members["code"].combine_chunks(), self.width)
        row_idx = ids.searchsorted(assignments["id"].to_numpy())
        sides = assignments["side"].to_numpy().astype(np.int8)
        is_real = (ids < self.decoys.start) | (ids >= self.decoys.stop)
        results = []
        for positions in _batch_tiles_by_size(assignments["tile"].to_numpy(), row_idx):
            rows, side = row_idx[positions], sides[positions]
            cosines = unit_vectors[rows] @ np.ascontiguousarray(unit_vectors[rows].mT)
            # Mask self-pairs, and pairs from the same part of a split cell, which are compared in that part's own tile.
            cosines[
                (side[..., np.newaxis] * side[:, np.newaxis] > 0)
                | np.eye(rows.shape[1], dtype=bool)
            ] = -np.inf
            selected, required = self._choose(
                cosines, capacities[rows], cutoffs[rows], is_real[rows]
            )
            tile, member, other = np.unravel_index(
                np.flatnonzero(selected), selected.shape
            )
            results.append(
                (
                    rows,
                    required,
                    rows[tile, member],
                    ids[rows[tile, other]],
                    cosines[tile, member, other],
                )
            )

        rows, required, *entries = (
            np.concatenate(parts, axis=None) for parts in zip(*results)
        )
        new_capacities = capacities.copy()
        np.maximum.at(new_capacities, rows, required)
        new_capacities, _, *lists, improved, _ = self._cut(
            new_capacities, *entries, np.ones(len(entries[0]), bool)
        )
        columns = [ids, new_capacities, pa.nulls(len(ids), pa.int32()), *lists]
        proposals = pa.table(
            columns, names=["id", "capacity", "links", "neighbours", "cosines"]
        )
        return proposals.filter(improved | (new_capacities > capacities))

    def _choose(
        self,
        cosines: np.ndarray,
        capacities: np.ndarray,
        cutoffs: np.ndarray,
        is_real: np.ndarray,
    ) -> tuple:
        """Select all links and the top-k other neighbours above the cutoff, or a spanning forest for crowded nodes.

        The forest excludes decoys because it must stay connected after they are removed.
        """
        is_link = cosines >= self.threshold
        required = _grow_capacity(capacities, is_link.sum(axis=2))
        non_links = np.where(is_link, -np.inf, cosines)
        k = min(self.descent.neighbours, cosines.shape[2])
        top_k = np.argpartition(non_links, -k)[..., -k:]
        selected = np.zeros_like(is_link)
        np.put_along_axis(
            selected,
            top_k,
            np.take_along_axis(non_links, top_k, 2) > cutoffs[..., np.newaxis],
            2,
        )
        selected |= is_link

        is_crowded = required > self.descent.most_room
        selected[is_crowded] = False
        for tile in np.flatnonzero(is_crowded.sum(axis=1) > 1):
            crowded = np.flatnonzero(is_crowded[tile] & is_real[tile])
            parents = _build_spanning_forest(is_link[tile][np.ix_(crowded, crowded)])
            selected[tile, crowded[parents >= 0], crowded[parents[parents >= 0]]] = True
        return selected, required

    def merge(
        self,
        ids: pa.Array,
        capacities: pa.Array,
        link_counts: pa.Array,
        *lists: pa.Array,
    ) -> tuple:
        """Merge each node's current list with its proposals, growing the capacity if the list is full."""
        offsets = find_run_offsets(ids.to_numpy())
        (neighbours, lengths), (cosines, _) = map(from_lists, lists)
        nodes = np.repeat(lengths_to_segment_ids(np.diff(offsets)), lengths)
        is_new = np.repeat(
            link_counts.is_null().to_numpy(zero_copy_only=False), lengths
        )
        max_capacities = np.maximum.reduceat(capacities, offsets[:-1])
        return ids.take(offsets[:-1]), *self._cut(
            max_capacities, nodes, neighbours, cosines, is_new
        )

    def _cut(
        self,
        capacities: np.ndarray,
        nodes: np.ndarray,
        neighbours: np.ndarray,
        cosines: np.ndarray,
        is_new: np.ndarray,
    ) -> tuple:
        """Deduplicate, sort and truncate each node's entries.

        Returns the capacity, link count, neighbours, cosines, and `improved` and `gained_link` flags per node.
        """
        pair_keys = nodes * len(nodes) + np.unique(neighbours, return_inverse=True)[1]
        is_link, order = cosines >= self.threshold, np.argsort(2 * pair_keys + is_new)
        order = order[find_run_offsets(pair_keys[order])[:-1]]
        order = order[np.lexsort((-cosines[order], nodes[order]))]
        counts, n_links = (
            np.bincount(nodes[idx], minlength=len(capacities))
            for idx in (order, order[is_link[order]])
        )

        capacity = _grow_capacity(capacities, n_links)
        sizes = np.minimum(self._room(capacity, n_links), counts)
        top_k = order[concat_ranges(0, counts) < np.repeat(sizes, counts)]
        lists = (
            to_list_array(neighbours[top_k], sizes),
            to_list_array(cosines[top_k], sizes),
        )
        added = top_k[is_new[top_k]]
        flags = (
            np.bincount(nodes[idx], minlength=len(capacities)) > 0
            for idx in (added, added[is_link[added]])
        )
        return capacity, n_links, *lists, *flags

    def _room(self, capacity: np.ndarray, n_links: np.ndarray) -> np.ndarray:
        return np.minimum(capacity, n_links + self.descent.neighbours)


def _batch_tiles_by_size(tiles: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of equal-sized tiles, with one row per tile holding the indices of its distinct members."""
    order = np.lexsort((ids, tiles))
    members = order[find_run_offsets(tiles[order], ids[order])[:-1]]
    offsets = find_run_offsets(tiles[members])
    for size in np.unique(np.diff(offsets)):
        rows = members[
            offsets[:-1][np.diff(offsets) == size, np.newaxis] + np.arange(size)
        ]
        yield from np.array_split(
            rows, min(len(rows), rows.size * size // _COSINE_BATCH_SIZE + 1)
        )


def _grow_capacity(capacity: np.ndarray, n_links: np.ndarray) -> np.ndarray:
    return np.where(n_links >= capacity, LIST_GROWTH_FACTOR * n_links, capacity)


def _build_spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return each node's parent in a breadth-first search. The first node of a component is its root, with -1."""
    parents = np.full(len(adjacency), -1)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents[next_frontier] = frontier[
                adjacency[np.ix_(frontier, next_frontier)].argmax(axis=0)
            ]
            frontier = next_frontier
    return parents
