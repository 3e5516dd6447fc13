"""K-means initialisation over the full dataset using k-means|| (Bahmani et al. 2012).

Each round samples candidates in proportion to their squared distance from the existing candidates, so
even a few outliers among billions of rows are represented. A final pass weights each candidate by the
number of rows nearest to it. The candidates can be reused for any k and any number of restarts.

Each input matrix holds the coordinates followed by one `UNIFORM_RANDOM_SQL` column per sampling round.
These values are seeded hashes of the row key, so they are independent of row order and partitioning.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np

from fitwright.operators.blocks import MatrixBlocks

SAMPLING_ROUNDS = 4
CANDIDATES_PER_ROUND = 100
# Uniform on the open interval (0, 1).
UNIFORM_RANDOM_SQL = (
    "(shiftrightunsigned(xxhash64({seed}, {number}, {key}), 12) + 0.5D) / pow(2, 52)"
)

_DISTANCE_BATCH_SIZE = 2**18
_SEARCH_GENERATIONS = 4
_REFINEMENT_ITERATIONS = 20


def squared_distances(points: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the squared distance matrix in row batches, using a matrix product with the centres' median as origin."""
    origin = np.median(centres, axis=0)
    centres = centres - origin
    scaled_centres = -2 * centres.T
    squared_norms = (centres**2).sum(axis=1)
    for batch in np.array_split(
        points, len(points) * len(centres) // _DISTANCE_BATCH_SIZE + 1
    ):
        batch = batch - origin
        yield batch @ scaled_centres + squared_norms + (batch**2).sum(
            axis=1, keepdims=True
        )


def sample_weighted_candidates(
    blocks: MatrixBlocks,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Sample candidates and return the centroid and count of the rows nearest to each, or None for empty input."""
    candidates = None
    for round_index in range(SAMPLING_ROUNDS):
        sampled = blocks.fold(
            partial(_sample_candidates, candidates, round_index),
            lambda *parts: _select_lowest_keys(np.concatenate(parts)),
        )
        if sampled is None:
            return None
        candidates = (
            sampled[:, 1:]
            if candidates is None
            else np.concatenate([candidates, sampled[:, 1:]])
        )
    sums = blocks.fold(
        partial(_compute_candidate_sums, np.unique(candidates, axis=0)), np.add
    )
    sums = sums[sums[:, 0] > 0]
    return sums[:, 1:] / sums[:, :1], sums[:, 0]


def _sample_candidates(
    candidates: np.ndarray | None, number: int, matrix: np.ndarray
) -> np.ndarray:
    """Draw a weighted sample in one pass by keeping the rows with the highest ratio of weight to exponential variate."""
    points, weights = matrix[:, :-SAMPLING_ROUNDS], 1
    if candidates is not None:
        weights = np.concatenate(
            [batch.min(axis=1) for batch in squared_distances(points, candidates)]
        )
    return _select_lowest_keys(
        np.column_stack([weights / np.log(matrix[:, number - SAMPLING_ROUNDS]), points])
    )


def _select_lowest_keys(entries: np.ndarray) -> np.ndarray:
    return entries[np.argsort(entries[:, 0])[:CANDIDATES_PER_ROUND]]


def _compute_candidate_sums(candidates: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    points = matrix[:, :-SAMPLING_ROUNDS]
    assignments = np.concatenate(
        [batch.argmin(axis=1) for batch in squared_distances(points, candidates)]
    )
    return np.column_stack(
        [
            np.bincount(assignments, weight, len(candidates))
            for weight in [None, *points.T]
        ]
    )


def select_initial_centres(
    candidates: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_starts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the distinct sets of k centres found by `n_starts` trials on the weighted candidates.

    The first generation of trials uses k-means++ initialisation. Later trials take the best solution so far
    and resample one of its centres in the same way, to escape local optima caused by outliers.
    """
    n_trials = math.ceil(n_starts / _SEARCH_GENERATIONS)
    pairwise_distances = _distances(candidates, candidates)
    selected = []

    def sample_indices(min_distances: np.ndarray | float) -> np.ndarray:
        return (
            weights * min_distances / rng.exponential(size=(n_trials, len(weights)))
        ).argmax(axis=1)

    for _ in range(k):
        selected.append(
            sample_indices(
                pairwise_distances[selected].min(axis=0) if selected else 1.0
            )
        )
    generations = [
        _refine_centres(candidates, weights, candidates[np.transpose(selected)])
    ]
    while len(generations) < _SEARCH_GENERATIONS:
        centres, costs = map(np.concatenate, zip(*generations))
        perturbed = np.repeat(centres[[costs.argmin()]], n_trials, axis=0)
        perturbed[np.arange(n_trials), np.arange(n_trials) % k] = candidates[
            sample_indices(_distances(candidates, perturbed[0]).min(axis=1))
        ]
        generations.append(_refine_centres(candidates, weights, perturbed))
    return np.unique(
        [
            solution[np.lexsort(solution.T)]
            for centres, _ in generations
            for solution in centres
        ],
        axis=0,
    )


def _refine_centres(
    candidates: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on the candidates for several sets of centres, returning the refined sets and their costs."""
    assignments = None
    for _ in range(_REFINEMENT_ITERATIONS):
        distances = _distances(candidates, np.concatenate(centres)).reshape(
            -1, *centres.shape[:2]
        )
        prev_assignments = assignments
        assignments = distances.argmin(axis=2)
        if np.array_equal(prev_assignments, assignments):
            break
        member_weights = (
            assignments.T[:, np.newaxis] == np.arange(centres.shape[1])[:, np.newaxis]
        ) * weights
        cluster_sizes = member_weights.sum(axis=2, keepdims=True)
        centres = np.where(
            cluster_sizes > 0,
            member_weights @ candidates / cluster_sizes.clip(1),
            centres,
        )
    return centres, weights @ distances.min(axis=2)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(list(squared_distances(points, centres))).clip(0)
