"""Sparse matrices stored as k²-trees with k = 2 (Brisaboa, Ladra and Navarro 2009), with pairwise row comparison.

The matrix is recursively split into quadrants. Each level stores four bits per node that mark the non-empty
quadrants, and the rank of a set bit is that quadrant's node index on the next level. The smallest non-empty
quadrants are stored as dense leaves.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_SIDE = 8
# Sentinel index for all-zero quadrants. It selects the last node, which is always kept all zero.
ZERO_NODE = -1

_LEAF_PAIR_BATCH_SIZE = 128


@dataclass(frozen=True)
class Quadtree:
    """Per-level `bits` indexed by (node, row, column), dense `leaves`, and per-row fill values for zeros (`blanks`)."""

    bits: list[np.ndarray]
    leaves: np.ndarray
    blanks: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        fill_values: np.ndarray,
        min_side: int,
    ) -> Self:
        """Build a tree from COO entries over a square of side at least `min_side`, with one fill value per data row."""
        depth = max((min_side - 1) // LEAF_SIDE, 1).bit_length()
        (rows, row_offsets), (columns, column_offsets) = np.divmod(
            rows, LEAF_SIDE
        ), np.divmod(columns, LEAF_SIDE)
        morton_codes = sum(
            (2 * (rows >> bit & 1) + (columns >> bit & 1)) << 2 * bit
            for bit in range(depth)
        )
        nodes, leaf_indices = np.unique(morton_codes, return_inverse=True)
        leaves = np.zeros((len(nodes) + 1, LEAF_SIDE, LEAF_SIDE), np.int64)
        bits = []
        leaves[leaf_indices, row_offsets, column_offsets] = values
        for _ in range(depth):
            quadrants, (nodes, parent_indices) = nodes & 3, np.unique(
                nodes >> 2, return_inverse=True
            )
            level_bits = np.zeros((len(nodes) + 1, 4), bool)
            level_bits[parent_indices, quadrants] = True
            bits.insert(0, level_bits.reshape(-1, 2, 2))
        return cls(bits, leaves, fill_values)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of each node, by quadrant row and column."""
        bits = self.bits[level]
        return np.where(bits, bits.cumsum().reshape(bits.shape) - 1, ZERO_NODE)[nodes]

    def filled(
        self, leaf_indices: np.ndarray, start_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of the given leaves, with zeros replaced by each row's fill value."""
        rows = start_rows[:, np.newaxis] + np.arange(LEAF_SIDE)
        values = self.leaves[leaf_indices]
        return rows, np.where(
            values == 0, self.blanks.take(rows, mode="clip")[..., np.newaxis], values
        )


def compare_rows(
    left: Quadtree,
    right: Quadtree,
    cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """For each (left row, right row) pair, return the sum of `cost_fn` over the compared columns and their count.

    The trees are traversed together, skipping regions where both are all zero. Every skipped column has the same
    cost, that of the two rows' fill values, so the caller can account for them with a single multiplication.
    """
    shape = len(left.blanks) + LEAF_SIDE, len(right.blanks) + LEAF_SIDE
    sums = np.zeros(shape, np.int64)
    counts = np.zeros(shape, np.int64)
    pairs = _find_leaf_pairs(left, right)
    for start in range(0, pairs.shape[1], _LEAF_PAIR_BATCH_SIZE):
        left_leaves, left_starts, right_leaves, right_starts = pairs[
            :, start : start + _LEAF_PAIR_BATCH_SIZE
        ]
        left_rows, left_values = left.filled(left_leaves, left_starts)
        right_rows, right_values = right.filled(right_leaves, right_starts)
        indices = left_rows[:, :, np.newaxis] * shape[1] + right_rows[:, np.newaxis]
        np.add.at(
            sums.ravel(),
            indices.ravel(),
            cost_fn(left_values[:, :, np.newaxis], right_values[:, np.newaxis])
            .sum(axis=3)
            .ravel(),
        )
        np.add.at(counts.ravel(), indices.ravel(), LEAF_SIDE)
    return sums[:-LEAF_SIDE, :-LEAF_SIDE], counts[:-LEAF_SIDE, :-LEAF_SIDE]


def _find_leaf_pairs(left: Quadtree, right: Quadtree) -> np.ndarray:
    """Return the leaf index and start row in each tree for leaf pairs that share columns and are not both zero."""
    pairs = np.zeros((4, 1), np.int64)
    for level in range(len(left.bits)):
        left_nodes, left_starts, right_nodes, right_starts = pairs
        row_offsets = np.array([0, LEAF_SIDE << len(left.bits) - level - 1])
        # Axes: (pair, left row half, right row half, column half).
        child_pairs = np.broadcast_arrays(
            left.children(level, left_nodes)[:, :, np.newaxis],
            np.add.outer(left_starts, row_offsets).reshape(-1, 2, 1, 1),
            right.children(level, right_nodes)[:, np.newaxis],
            np.add.outer(right_starts, row_offsets).reshape(-1, 1, 2, 1),
        )
        left_nodes, left_starts, right_nodes, right_starts = pairs = np.reshape(
            child_pairs, (4, -1)
        )
        in_bounds = (left_starts < len(left.blanks)) & (
            right_starts < len(right.blanks)
        )
        pairs = pairs[
            :, in_bounds & ((left_nodes != ZERO_NODE) | (right_nodes != ZERO_NODE))
        ]
    return pairs
