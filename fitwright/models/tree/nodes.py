"""Tree data structures and cost-complexity pruning. The root is node 1, and node i has children 2i and 2i + 1."""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np


@dataclass(frozen=True)
class GrowthLimits:
    """Stopping criteria for tree growth.

    A node can split if it has at least `min_split` rows, its depth is less than `max_depth`, and each
    child gets at least `min_leaf` rows.

    Categorical levels with equal class proportions are indistinguishable within a node. Unless
    `part_equal_levels` is set, they stay in one branch even if that leaves the other too small for a split.
    """

    min_split: int = 20
    min_leaf: int = 7
    max_depth: int = 30
    part_equal_levels: bool = True


# Row count per class.
ClassCounts = tuple[int, ...]


class Surrogate(NamedTuple):
    """A fallback split on another feature that routes `agreement` rows the same way as the primary split.

    A numeric surrogate has a `threshold` and a direction. A categorical surrogate has the level codes for
    each branch and cannot route unseen levels.
    """

    feature: int
    threshold: float | None
    below_goes_left: bool | None
    agreement: int
    left_levels: tuple[int, ...] = ()
    right_levels: tuple[int, ...] = ()

    @classmethod
    def restored(cls, fields: Sequence) -> Self:
        """Deserialize a surrogate from nested lists."""
        return cls(*fields[:4], *map(tuple, fields[4:]))

    @property
    def merit(self) -> tuple:
        """Sort key, higher is better: agreement, with ties going to the earlier feature, then the lower threshold."""
        return self.agreement, -self.feature, -(self.threshold or 0)

    def directions(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the feature values: those the surrogate can route and those it routes left."""
        if self.threshold is None:
            is_left = np.isin(values, self.left_levels)
            return is_left | np.isin(values, self.right_levels), is_left
        return ~np.isnan(values), (values < self.threshold) == self.below_goes_left


class Split(NamedTuple):
    """A binary split on one feature, with the class counts of the rows where that feature is not missing.

    Numeric values below `threshold` go left. For a categorical feature, `levels` holds the codes of the smaller
    branch, which is enough for routing; a tree with surrogates also stores `larger_levels`. A row with a missing
    value follows the first of the `surrogates` that can route it. Remaining missing values, and levels not seen
    at this node, go to the larger branch.
    """

    feature: int
    threshold: float | None
    levels: tuple[int, ...] | None
    left: ClassCounts
    right: ClassCounts
    surrogates: tuple[Surrogate, ...] = ()
    larger_levels: tuple[int, ...] | None = None

    @classmethod
    def restored(cls, fields: Sequence) -> Self:
        """Deserialize a split from nested lists."""
        split = cls(
            *(tuple(field) if isinstance(field, list) else field for field in fields)
        )
        return split._replace(
            surrogates=tuple(map(Surrogate.restored, split.surrogates))
        )

    @property
    def left_levels(self) -> tuple[int, ...] | None:
        """The level codes routed left, or None if they are not stored."""
        return self.larger_levels if self.default_left else self.levels

    @property
    def right_levels(self) -> tuple[int, ...] | None:
        """The level codes routed right, or None if they are not stored."""
        return self.levels if self.default_left else self.larger_levels

    @property
    def gain(self) -> Fraction:
        """The exact decrease in total Gini impurity."""
        left_rows = sum(self.left)
        right_rows = sum(self.right)
        squared_imbalance = sum(
            (left * right_rows - right * left_rows) ** 2
            for left, right in zip(self.left, self.right)
        )
        return Fraction(
            squared_imbalance, (left_rows + right_rows) * left_rows * right_rows
        )

    @property
    def merit(self) -> tuple:
        """Sort key, higher is better: gain, with ties going to the earlier feature, then the lower threshold."""
        return self.gain, -self.feature, -(self.threshold or 0)

    @property
    def default_left(self) -> bool:
        """Whether the left branch is the default, i.e. has at least as many rows as the right."""
        return sum(self.left) >= sum(self.right)

    def with_surrogates(self, candidates: Iterable[Surrogate]) -> Self:
        """Return a copy with the candidates that beat always choosing the larger branch, sorted best first."""
        useful = (
            surrogate
            for surrogate in candidates
            if surrogate.agreement > max(sum(self.left), sum(self.right))
        )
        return self._replace(
            surrogates=tuple(
                sorted(useful, key=lambda surrogate: surrogate.merit, reverse=True)
            )
        )

    def goes_left(self, matrix: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Return a mask of the given rows that go to the left child. NaN marks a missing value."""
        values = matrix[rows, self.feature]
        is_left = (
            values < self.threshold
            if self.levels is None
            else np.isin(values, self.levels) != self.default_left
        )
        unrouted = np.flatnonzero(np.isnan(values))
        for surrogate in self.surrogates:
            is_routed, is_left[unrouted] = surrogate.directions(
                matrix[rows, surrogate.feature][unrouted]
            )
            unrouted = unrouted[~is_routed]
        is_left[unrouted] = self.default_left
        return is_left


class Node(NamedTuple):
    """A tree node with its training class counts and its split, which is None for a leaf."""

    counts: ClassCounts
    split: Split | None = None

    @property
    def rows(self) -> int:
        """The total row count across all classes."""
        return sum(self.counts)

    @property
    def predicted(self) -> int:
        """The index of the majority class. Ties go to the first class."""
        return self.counts.index(max(self.counts))

    @property
    def errors(self) -> int:
        """The number of rows misclassified by predicting the majority class."""
        return self.rows - max(self.counts)


Nodes = dict[int, Node]


def deserialize_nodes(items: Iterable[Sequence]) -> Nodes:
    """Rebuild nodes from (node ID, node) pairs serialized as nested lists."""
    return {
        node_id: Node(tuple(counts), split and Split.restored(split))
        for node_id, (counts, split) in items
    }


def get_node_depth(node_id: int) -> int:
    """Return the depth of a node, where the root has depth 0."""
    return node_id.bit_length() - 1


def split_leaf(nodes: Nodes, node_id: int, split: Split) -> tuple[int, int]:
    """Split a leaf in place and return the child IDs. Rows with missing values are counted in the larger child."""
    node = nodes[node_id]
    smaller = split.right if split.default_left else split.left
    larger = tuple(total - count for total, count in zip(node.counts, smaller))
    left, right = (larger, smaller) if split.default_left else (smaller, larger)
    nodes |= {
        node_id: node._replace(split=split),
        2 * node_id: Node(left),
        2 * node_id + 1: Node(right),
    }
    return 2 * node_id, 2 * node_id + 1


def route_rows(
    nodes: Nodes, matrix: np.ndarray, rows: np.ndarray, target_ids: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through the tree, yielding the node ID and row indices of each target node they reach."""
    ancestor_ids = {
        node_id >> shift
        for node_id in target_ids
        for shift in range(1, node_id.bit_length())
    }
    stack = [(1, rows)]
    while stack:
        node_id, rows = stack.pop()
        if len(rows) and node_id in target_ids:
            yield node_id, rows
        if len(rows) and node_id in ancestor_ids:
            split = nodes[node_id].split
            is_left = split.goes_left(matrix, rows)
            stack += [
                (2 * node_id, rows.compress(is_left)),
                (2 * node_id + 1, rows.compress(~is_left)),
            ]


def _compute_node_costs(
    nodes: Nodes, leaf_penalty: Fraction, frontier: Collection[int] = ()
) -> tuple:
    """Return each node's cost as a leaf and its minimum possible cost, both scaled to integers.

    A subtree costs its error count plus `leaf_penalty` per leaf. Unexplored nodes in `frontier` are
    assumed to reach the best case: a split into two error-free leaves.
    """
    scaled_penalty, error_weight = leaf_penalty.as_integer_ratio()
    leaf_costs, min_costs = {}, {}
    for node_id in sorted(nodes, reverse=True):
        leaf_costs[node_id] = nodes[node_id].errors * error_weight + scaled_penalty
        if nodes[node_id].split:
            split_cost = min_costs[2 * node_id] + min_costs[2 * node_id + 1]
        else:
            split_cost = 2 * scaled_penalty if node_id in frontier else math.inf
        min_costs[node_id] = min(leaf_costs[node_id], split_cost)
    return leaf_costs, min_costs


def prune(nodes: Nodes, leaf_penalty: Fraction) -> Nodes:
    """Return the smallest subtree that minimises errors + `leaf_penalty` * leaves."""
    leaf_costs, min_costs = _compute_node_costs(nodes, leaf_penalty)
    pruned_tree, stack = {}, [min(nodes)]
    while stack:
        node_id = stack.pop()
        if min_costs[node_id] < leaf_costs[node_id]:
            pruned_tree[node_id] = nodes[node_id]
            stack += [2 * node_id, 2 * node_id + 1]
        else:
            pruned_tree[node_id] = nodes[node_id]._replace(split=None)
    return pruned_tree


def get_splittable_leaves(
    nodes: Nodes,
    leaf_ids: Collection[int],
    leaf_penalty: Fraction,
    limits: GrowthLimits,
) -> list[int]:
    """Return the unexplored leaves whose split could still survive pruning.

    A split is certain to be pruned if, even with no errors below it, some ancestor costs no more as a leaf.
    Skipping these splits does not change the pruned tree, and it bounds the number of nodes grown
    by the leaf penalty rather than by the row count.
    """
    leaf_ids = {
        node_id
        for node_id in leaf_ids
        if nodes[node_id].rows >= limits.min_split
        and get_node_depth(node_id) < limits.max_depth
    }
    leaf_costs, min_costs = _compute_node_costs(nodes, leaf_penalty, leaf_ids)
    cost_budget = {}
    for node_id in sorted(nodes):
        parent_id, sibling_id = node_id // 2, node_id ^ 1
        inherited_budget = (
            cost_budget[parent_id] - min_costs[sibling_id]
            if parent_id in cost_budget
            else math.inf
        )
        cost_budget[node_id] = min(inherited_budget, leaf_costs[node_id])
    return [
        node_id
        for node_id in sorted(leaf_ids)
        if 2 * leaf_penalty.numerator < cost_budget[node_id]
    ]
