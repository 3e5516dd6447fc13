"""Distributed training of multiple decision trees on Spark, based on PLANET (Panda et al. 2009).

Large nodes are split level by level: each partition builds class histograms, Spark aggregates them,
and one task per search range selects the best split. No input rows are shuffled at this stage. Once
a node is small enough, its rows are shuffled to a single task, which grows the rest of its subtree.

Each matrix holds the feature columns, then the class index, then the fold ID. Tree t is trained on all
rows outside fold t, so tree 0 uses the full dataset and the others are used for cross-validation.
"""

import json
import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fitwright.models.tree.nodes import (
    GrowthLimits,
    Node,
    Nodes,
    Split,
    Surrogate,
    split_leaf,
    prune,
    deserialize_nodes,
    route_rows,
    get_splittable_leaves,
)
from fitwright.models.tree.splits import (
    ClassHistogram,
    SearchRange,
    compute_agreement_upper_bounds,
    find_best_split,
    find_best_surrogate,
    build_class_histogram,
    compute_gain_upper_bounds,
    refine_search_ranges,
    sort_values_by_class,
)
from fitwright.operators.blocks import MatrixBlocks
from fitwright.operators.frames import apply_in_groups

# Per-task row limits for an exact search over distinct values and for growing a subtree locally.
EXACT_ROWS = 100_000
SUBTREE_ROWS = 400_000

LABEL, FOLD = -2, -1

Forest = dict[int, Nodes]
_NodeKey = tuple[int, int]


@dataclass(frozen=True)
class TreeGrower:
    """Trains classification trees on numeric and categorical features, pruned with complexity parameter `cp`."""

    is_category: Sequence[bool]
    classes: int
    cp: Fraction
    limits: GrowthLimits
    surrogates: bool

    def grow(self, blocks: MatrixBlocks, per_fold: bool) -> Forest:
        """Train a pruned tree on all rows and, if `per_fold` is set, one more for each held-out fold."""
        forest = {
            tree_id: {1: root}
            for tree_id, root in self._roots(blocks).items()
            if per_fold or not tree_id
        }
        frontier = self._promising(forest, [(tree_id, 1) for tree_id in forest])
        large_nodes = frontier
        while large_nodes:
            children = self._split_large(blocks, forest, large_nodes)
            frontier = self._promising(
                forest, sorted({*frontier, *children} - set(large_nodes))
            )
            large_nodes = [
                (tree_id, node_id)
                for tree_id, node_id in frontier
                if forest[tree_id][node_id].rows > SUBTREE_ROWS
            ]
        if frontier:
            self._finish_small(blocks, forest, frontier)
        return {
            tree_id: prune(nodes, self._leaf_price(nodes))
            for tree_id, nodes in forest.items()
        }

    def held_out_counts(
        self, blocks: MatrixBlocks, forest: Forest
    ) -> dict[_NodeKey, Node]:
        """Return the class counts at every node for the rows in its tree's held-out fold."""
        node_keys = [
            (tree_id, node_id) for tree_id, nodes in forest.items() for node_id in nodes
        ]
        return self._count(blocks, forest, node_keys, operator.eq)

    def _roots(self, blocks: MatrixBlocks) -> dict[int, Node]:
        def count_by_fold_and_class(matrix: np.ndarray) -> Counter:
            counts = np.bincount(
                (self.classes * matrix[:, FOLD] + matrix[:, LABEL]).astype(int)
            ).tolist()
            return Counter(
                {
                    divmod(code, self.classes): count
                    for code, count in enumerate(counts)
                    if count
                }
            )

        def build_root(tree_id: int) -> Node:
            return Node(
                tuple(
                    sum(counts[fold, label] for fold in folds - {tree_id})
                    for label in range(self.classes)
                )
            )

        counts = blocks.fold(count_by_fold_and_class, operator.add) or Counter()
        folds = {fold for fold, _ in counts}
        return {tree_id: build_root(tree_id) for tree_id in sorted({0, *folds})}

    def _count(
        self,
        blocks: MatrixBlocks,
        forest: Forest,
        node_keys: Sequence[_NodeKey],
        fold_filter: Callable,
    ) -> dict[_NodeKey, Node]:
        index_by_key = {key: index for index, key in enumerate(node_keys)}

        def count_classes(matrix: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(node_keys), self.classes), np.int64)
            for key, rows in _iter_node_rows(forest, matrix, node_keys, fold_filter):
                counts[index_by_key[key]] = self._leaf(matrix[rows, LABEL]).counts
            return counts

        totals = blocks.fold(count_classes, np.add).tolist() if node_keys else []
        return {key: Node(tuple(counts)) for key, counts in zip(node_keys, totals)}

    def _leaf(self, labels: np.ndarray) -> Node:
        return Node(
            tuple(np.bincount(labels.astype(int), minlength=self.classes).tolist())
        )

    def _leaf_price(self, nodes: Nodes) -> Fraction:
        return self.cp * nodes[1].errors

    def _promising(
        self, forest: Forest, node_keys: Sequence[_NodeKey]
    ) -> list[_NodeKey]:
        return [
            (tree_id, node_id)
            for tree_id, leaf_ids in _group_nodes_by_tree(node_keys).items()
            for node_id in get_splittable_leaves(
                forest[tree_id],
                leaf_ids,
                self._leaf_price(forest[tree_id]),
                self.limits,
            )
        ]

    def _whole_spans(self, node: Node, exact: bool) -> list[SearchRange]:
        """Return an unbounded search range per feature, excluding the split feature when searching for surrogates."""
        ranges = [
            SearchRange(feature, is_category, exact or is_category)
            for feature, is_category in enumerate(self.is_category)
        ]
        return (
            [
                search_range
                for search_range in ranges
                if search_range.feature != node.split.feature
            ]
            if node.split
            else ranges
        )

    def _split_large(
        self, blocks: MatrixBlocks, forest: Forest, node_keys: Sequence[_NodeKey]
    ) -> list[_NodeKey]:
        """Split each node that has a valid split and return the keys of the new children."""
        splits_by_node = self._best_per_feature(blocks, forest, node_keys)
        children = []
        for (tree_id, node_id), splits in splits_by_node.items():
            best_split = max(splits, key=lambda split: split.merit)
            children += [
                (tree_id, child_id)
                for child_id in split_leaf(forest[tree_id], node_id, best_split)
            ]
        if self.surrogates:
            for (tree_id, node_id), candidates in self._best_per_feature(
                blocks, forest, splits_by_node
            ).items():
                split_leaf(
                    forest[tree_id],
                    node_id,
                    forest[tree_id][node_id].split.with_surrogates(candidates),
                )
            for (tree_id, node_id), child in self._count(
                blocks, forest, children, operator.ne
            ).items():
                forest[tree_id][node_id] = child
        return children

    def _best_per_feature(
        self, blocks: MatrixBlocks, forest: Forest, node_keys: Iterable[_NodeKey]
    ) -> dict[_NodeKey, list]:
        """Find splits for leaves and surrogates for internal nodes, refining the search ranges until none remain.

        The best surrogate is needed for every feature, but a split is refined only if it can beat
        the splits on the other features.
        """
        best: dict[_NodeKey, dict[int, Split | Surrogate]] = defaultdict(dict)

        def can_improve(key: _NodeKey, search_range: SearchRange) -> bool:
            incumbents = (
                rule
                for rule in best[key].values()
                if isinstance(rule, Split) or rule.feature == search_range.feature
            )
            return all(
                search_range.ceiling >= incumbent.merit[0] for incumbent in incumbents
            )

        searches = [
            ((tree_id, node_id), search_range)
            for tree_id, node_id in node_keys
            for search_range in self._whole_spans(
                forest[tree_id][node_id],
                exact=forest[tree_id][node_id].rows <= EXACT_ROWS,
            )
        ]
        while searches:
            refined_searches = []
            for key, candidate, subranges in self._search(blocks, forest, searches):
                if (
                    candidate
                    and candidate.merit
                    >= best[key].get(candidate.feature, candidate).merit
                ):
                    best[key][candidate.feature] = candidate
                refined_searches += [(key, search_range) for search_range in subranges]
            searches = [search for search in refined_searches if can_improve(*search)]
        return {
            key: list(candidates.values())
            for key, candidates in best.items()
            if candidates
        }

    def _search(
        self,
        blocks: MatrixBlocks,
        forest: Forest,
        searches: Sequence[tuple[_NodeKey, SearchRange]],
    ) -> Iterator[tuple[_NodeKey, Split | Surrogate | None, list[SearchRange]]]:
        """Scan the data once, yielding each range's best candidate at a bin boundary and the subranges that could beat it."""
        searches_by_node = defaultdict(dict)
        for search_id, (key, search_range) in enumerate(searches):
            searches_by_node[key].setdefault(search_range.feature, []).append(search_id)
        is_surrogate_search = any(
            forest[tree_id][node_id].split for tree_id, node_id in searches_by_node
        )
        count_cols = [
            f"n{label}" for label in range(2 if is_surrogate_search else self.classes)
        ]
        exact_rows = EXACT_ROWS

        def build_histograms(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
            histograms = []
            for (tree_id, node_id), node_rows in _iter_node_rows(
                forest, matrix, list(searches_by_node), operator.ne
            ):
                rows, labels = _get_split_targets(
                    matrix, node_rows, forest[tree_id][node_id].split
                )
                for feature, search_ids in searches_by_node[tree_id, node_id].items():
                    sorted_values = sort_values_by_class(
                        matrix[rows, feature], labels, len(count_cols)
                    )
                    for search_id in search_ids:
                        bin_ids, hist = build_class_histogram(
                            searches[search_id][1], sorted_values
                        )
                        histograms.append(
                            (
                                np.full(len(bin_ids), search_id),
                                bin_ids,
                                hist.low,
                                hist.high,
                                *hist.counts,
                            )
                        )
            if histograms:
                columns = list(map(np.concatenate, zip(*histograms)))
                yield pa.record_batch(
                    columns, names=["search", "cell", "low", "high", *count_cols]
                )

        def select_best_candidate(bin_counts: pa.Table) -> pa.Table:
            key, search_range = searches[bin_counts["search"][0].as_py()]
            low, high, *class_counts = (
                column.to_numpy() for column in bin_counts.sort_by("low").columns[2:]
            )
            hist = ClassHistogram(low, high, np.array(class_counts))
            if split := forest[key[0]][key[1]].split:
                candidate = find_best_surrogate(search_range, hist, split)
                upper_bounds = compute_agreement_upper_bounds(search_range, hist)
            else:
                candidate = find_best_split(
                    search_range, hist, self.limits, self.surrogates
                )
                upper_bounds = compute_gain_upper_bounds(search_range, hist)
            subranges = refine_search_ranges(
                search_range,
                hist,
                upper_bounds,
                float(candidate.merit[0]) if candidate else 0.0,
                exact_rows,
            )
            return pa.table({"result": [json.dumps([key, candidate, subranges])]})

        schema = "search bigint, cell bigint, low double, high double" + "".join(
            f", {name} bigint" for name in count_cols
        )
        histograms_df = (
            blocks.map(build_histograms, schema)
            .groupBy("search", "cell")
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                *(F.sum(name).alias(name) for name in count_cols),
            )
        )
        deserialize = Surrogate.restored if is_surrogate_search else Split.restored
        for row in (
            histograms_df.groupBy("search")
            .applyInArrow(select_best_candidate, "result string")
            .collect()
        ):
            key, candidate, subranges = json.loads(row.result)
            yield tuple(key), candidate and deserialize(candidate), [
                SearchRange(*fields) for fields in subranges
            ]

    def _finish_small(
        self, blocks: MatrixBlocks, forest: Forest, node_keys: Sequence[_NodeKey]
    ) -> None:
        """Shuffle each small node's rows to one task, grow its subtree there and merge it into the forest."""
        node_keys = sorted(node_keys, key=lambda key: -forest[key[0]][key[1]].errors)
        task_ids = {key: task_id for task_id, key in enumerate(node_keys)}

        def serialize_node_rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
            for key, rows in _iter_node_rows(forest, matrix, node_keys, operator.ne):
                task_id = pa.array([task_ids[key]], pa.int32())
                yield pa.record_batch(
                    {"task": task_id, "values": [matrix.T.take(rows, axis=1).tobytes()]}
                )

        def grow_subtree(chunks: pa.Table) -> pa.Table:
            tree_id, node_id = node_keys[chunks["task"][0].as_py()]
            num_columns = len(self.is_category) + 2
            columns = np.hstack(
                [
                    np.frombuffer(chunk.as_buffer()).reshape(num_columns, -1)
                    for chunk in chunks["values"]
                ]
            )
            nodes = self._grow_in_task(
                columns.T,
                {node_id: forest[tree_id][node_id]},
                self._leaf_price(forest[tree_id]),
            )
            return pa.table({"subtree": [json.dumps([tree_id, list(nodes.items())])]})

        node_rows_df = blocks.map(serialize_node_rows, "task int, values binary")
        for row in apply_in_groups(
            node_rows_df, "task", len(node_keys), grow_subtree, "subtree string"
        ).collect():
            tree_id, items = json.loads(row.subtree)
            forest[tree_id] |= deserialize_nodes(items)

    def _grow_in_task(
        self, matrix: np.ndarray, nodes: Nodes, leaf_penalty: Fraction
    ) -> Nodes:
        """Grow and prune a subtree in memory.

        Nodes track row indices and sort one feature at a time, so the matrix is never copied.
        """
        frontier = dict.fromkeys(nodes, np.arange(len(matrix)))
        while frontier:
            parent_rows, frontier = frontier, {}
            for node_id in get_splittable_leaves(
                nodes, parent_rows, leaf_penalty, self.limits
            ):
                if split := self._split_in_task(
                    matrix, parent_rows[node_id], nodes[node_id]
                ):
                    goes_left = split.goes_left(matrix, parent_rows[node_id])
                    for child_id, mask in zip(
                        split_leaf(nodes, node_id, split), (goes_left, ~goes_left)
                    ):
                        frontier[child_id] = parent_rows[node_id].compress(mask)
                        if split.surrogates:
                            nodes[child_id] = self._leaf(
                                matrix[frontier[child_id], LABEL]
                            )
        return prune(nodes, leaf_penalty)

    def _split_in_task(
        self, matrix: np.ndarray, node_rows: np.ndarray, leaf: Node
    ) -> Split | None:
        def iter_histograms(
            node: Node, num_classes: int
        ) -> Iterator[tuple[SearchRange, ClassHistogram]]:
            rows, labels = _get_split_targets(matrix, node_rows, node.split)
            for search_range in self._whole_spans(node, exact=True):
                yield search_range, build_class_histogram(
                    search_range,
                    sort_values_by_class(
                        matrix[:, search_range.feature][rows], labels, num_classes
                    ),
                )[1]

        splits = (
            find_best_split(search_range, hist, self.limits, self.surrogates)
            for search_range, hist in iter_histograms(leaf, self.classes)
        )
        split = max(
            filter(None, splits), key=lambda candidate: candidate.merit, default=None
        )
        if not (split and self.surrogates):
            return split
        branch_histograms = iter_histograms(leaf._replace(split=split), 2)
        return split.with_surrogates(
            filter(
                None,
                (
                    find_best_surrogate(search_range, hist, split)
                    for search_range, hist in branch_histograms
                ),
            )
        )


def _group_nodes_by_tree(node_keys: Sequence[_NodeKey]) -> dict[int, set[int]]:
    node_ids_by_tree = defaultdict(set)
    for tree_id, node_id in node_keys:
        node_ids_by_tree[tree_id].add(node_id)
    return node_ids_by_tree


def _iter_node_rows(
    forest: Forest,
    matrix: np.ndarray,
    node_keys: Sequence[_NodeKey],
    fold_filter: Callable,
) -> Iterator[tuple[_NodeKey, np.ndarray]]:
    """Yield each node's key and row indices, using only rows that satisfy `fold_filter(fold, tree_id)`."""
    for tree_id, target_ids in _group_nodes_by_tree(node_keys).items():
        for node_id, rows in route_rows(
            forest[tree_id],
            matrix,
            np.flatnonzero(fold_filter(matrix[:, FOLD], tree_id)),
            target_ids,
        ):
            yield (tree_id, node_id), rows


def _get_split_targets(
    matrix: np.ndarray, rows: np.ndarray, split: Split | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and target labels for a search.

    A split search targets the class labels. A surrogate search targets the branch chosen by `split`
    and excludes rows where the split feature is missing.
    """
    if split is None:
        return rows, matrix[rows, LABEL]
    rows = rows[~np.isnan(matrix[rows, split.feature])]
    return rows, split.goes_left(matrix, rows)
