"""Balanced spatial partitioning with a k-d tree, used to route points to tasks."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# Covers the rounding error from rotating a point onto the principal axes.
_RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KDTree:
    """A k-d tree on the principal axes of a sample. Node i has children 2i and 2i + 1.

    Each internal node stores its split `axis`, its split value `cut`, and its bounds `low` and `high` on
    that axis. Splits are at medians, so dense regions get smaller cells rather than overloaded ones.
    """

    depth: int
    rotation: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        """Fit a tree with `depth` levels to the sample, splitting each node on its highest-variance axis."""
        centred = sample - sample.mean(axis=0)
        centred /= np.abs(centred).max() or 1.0
        rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
        unbounded = np.full((1, len(rotation)), np.inf)
        return cls(
            depth,
            rotation,
            *_build_tree_nodes(_rotate(sample, rotation), depth, -unbounded, unbounded)
        )

    def subtree(self, cell: int, sample: np.ndarray, depth: int) -> np.ndarray:
        """Return the axes, split values and bounds of a `depth`-level subtree fitted to a sample of one cell."""
        lows = np.full((1, len(self.rotation)), -np.inf)
        highs = np.full((1, len(self.rotation)), np.inf)
        for level in reversed(range(self.depth)):
            node, is_upper = divmod((len(self) + cell) >> level, 2)
            (lows if is_upper else highs)[0, self.axis[node]] = self.cut[node]
        rotated = (
            _rotate(sample, self.rotation) if len(sample) else np.clip(0.0, lows, highs)
        )
        return np.array(
            _build_tree_nodes(
                rotated[np.arange(max(len(rotated), 2**depth)) % len(rotated)],
                depth,
                lows,
                highs,
            )
        )

    def deepened(self, subtrees: Mapping[int, np.ndarray], depth: int) -> Self:
        """Return a copy with each cell replaced by a `depth`-level subtree. `subtrees` may omit unsampled cells."""
        all_subtrees = [
            subtrees[cell] if cell in subtrees else self.subtree(cell, [], depth)
            for cell in range(len(self))
        ]
        levels = (
            subtree[:, 2**level : 2 ** (level + 1)]
            for level in range(depth)
            for subtree in all_subtrees
        )
        axis, cut, low, high = np.hstack(
            [np.array([self.axis, self.cut, self.low, self.high]), *levels]
        )
        return replace(
            self,
            depth=self.depth + depth,
            axis=axis.astype(int),
            cut=cut,
            low=low,
            high=high,
        )

    def __len__(self) -> int:
        return 2**self.depth

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        rotated = _rotate(points, self.rotation)
        row = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (rotated[row, self.axis[node]] >= self.cut[node])
        return node - len(self)

    def others_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point and cell indices of all cells within each point's radius, excluding its own cell.

        The third array holds a lower bound on the distance from the point to anything in that cell.
        """
        rotated = _rotate(points, self.rotation)
        error_bound = _RELATIVE_TOLERANCE * np.abs(rotated).sum(axis=1)
        max_squared = (radius * (1 + _RELATIVE_TOLERANCE) + error_bound) ** 2
        row = np.arange(len(points))
        node = np.ones(len(points), int)
        squared_distances = np.zeros(len(points))
        for _ in range(self.depth):
            coordinate = rotated[row, self.axis[node]]
            box_offset = coordinate - np.clip(
                coordinate, self.low[node], self.high[node]
            )
            far_child_squared = (
                squared_distances - box_offset**2 + (coordinate - self.cut[node]) ** 2
            )
            near_child = 2 * node + (coordinate >= self.cut[node])
            crosses_split = ~(far_child_squared > max_squared[row])
            row = np.concatenate([row, row[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            squared_distances = np.concatenate(
                [squared_distances, far_child_squared[crosses_split]]
            )
        other_cells = slice(len(points), None)
        min_distances = (
            np.sqrt(squared_distances[other_cells].clip(0)) * (1 - _RELATIVE_TOLERANCE)
            - error_bound[row[other_cells]]
        )
        return row[other_cells], node[other_cells] - len(self), min_distances.clip(0)


def _build_tree_nodes(
    rotated: np.ndarray, depth: int, lows: np.ndarray, highs: np.ndarray
) -> list[np.ndarray]:
    """Return each node's axis, split value and bounds for a tree over rotated points within `lows` and `highs`."""
    boxes = rotated[np.newaxis, : len(rotated) >> depth << depth]
    nodes = [(np.zeros(1, int), *np.zeros((3, 1)))]
    for _ in range(depth):
        box_idx = np.arange(len(boxes))
        half = boxes.shape[1] // 2
        axis = boxes.var(axis=1).argmax(axis=1)
        boxes = boxes[box_idx[:, np.newaxis], boxes[box_idx, :, axis].argsort(axis=1)]
        cut = (boxes[box_idx, half - 1, axis] + boxes[box_idx, half, axis]) / 2
        nodes.append((axis, cut, lows[box_idx, axis], highs[box_idx, axis]))
        boxes = boxes.reshape(-1, half, rotated.shape[1])
        lows = lows.repeat(2, axis=0)
        highs = highs.repeat(2, axis=0)
        highs[2 * box_idx, axis] = lows[2 * box_idx + 1, axis] = cut
    return list(map(np.concatenate, zip(*nodes)))


def _rotate(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Compute `points @ rotation` without BLAS, whose rounding can depend on the other rows in a batch."""
    return sum(points[:, [axis]] * rotation[axis] for axis in range(len(rotation)))
