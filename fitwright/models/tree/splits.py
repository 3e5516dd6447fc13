"""Histogram-based search for a node's best split or surrogate on a single feature.

A bin may contain many distinct values. Each class's contribution to the Gini gain is convex in the left
branch's counts, so the gain inside a bin is bounded by the best corners of its count range (Alsabti, Ranka
and Singh 1998). Only bins whose upper bound beats the best split at a bin boundary need refining. Surrogates
are searched in the same way, using the two branches of the primary split as the classes.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fitwright.models.tree.nodes import ClassCounts, GrowthLimits, Split, Surrogate

_BINS_PER_RANGE = 1024
# Dropping this many of a double's 52 mantissa bits leaves 128 bins per power of two.
_COARSE_BITS = 45
# Floating-point gains within this relative tolerance are compared using exact arithmetic.
ROUNDING_TOLERANCE = 1e-9
MIN_SURROGATE_BRANCH_ROWS = 2


class ClassHistogram(NamedTuple):
    """Class counts over ascending bins of a feature's values. `counts` has a row per class and a column per bin."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray


class SearchRange(NamedTuple):
    """A range of one feature's values that may contain a node's best split.

    If `exact` is set, each distinct value gets its own bin. Once the range is refined, `before` and `total`
    hold the class counts below it and in the whole node. `ceiling` is an upper bound on the gain or
    agreement of any split inside it.
    """

    feature: int
    is_category: bool
    exact: bool
    low: float = -math.inf
    high: float = math.inf
    before: ClassCounts = (0,)
    total: ClassCounts | None = None
    ceiling: float = math.inf


def sort_values_by_class(
    values: np.ndarray, labels: np.ndarray, num_classes: int
) -> list[np.ndarray]:
    """Return all values, then the values of each class except the first, each sorted along the last axis."""
    return [
        np.sort(values),
        *(
            np.sort(values.compress(labels == label, axis=-1))
            for label in range(1, num_classes)
        ),
    ]


def build_class_histogram(
    search_range: SearchRange, sorted_values: Sequence[np.ndarray]
) -> tuple[np.ndarray, ClassHistogram]:
    """Return the bin IDs and class histogram of a search range, given the output of `sort_values_by_class`."""
    values, *values_by_class = sorted_values
    range_values = (
        values[
            values.searchsorted(search_range.low) : values.searchsorted(
                search_range.high, "right"
            )
        ]
        + 0.0
    )
    if search_range.exact:
        bin_ids = range_values.view(np.int64)
    elif search_range.total is None:
        bin_ids = range_values.view(np.int64) >> _COARSE_BITS
    else:
        bin_ids = (
            (range_values - search_range.low)
            / (search_range.high - search_range.low)
            * _BINS_PER_RANGE
        ).astype(np.int64)
    is_edge = np.ones(len(bin_ids) + 1, bool)
    is_edge[1:-1] = bin_ids[1:] != bin_ids[:-1]
    edges = np.flatnonzero(is_edge)
    starts, ends = edges[:-1], edges[1:]
    low = range_values[starts]
    high = range_values[ends - 1]
    counts = [
        class_values.searchsorted(high, "right") - class_values.searchsorted(low)
        for class_values in values_by_class
    ]
    return bin_ids[starts], ClassHistogram(
        low, high, np.array([ends - starts - sum(counts), *counts])
    )


def find_best_split(
    search_range: SearchRange,
    hist: ClassHistogram,
    limits: GrowthLimits,
    store_all_levels: bool = False,
) -> Split | None:
    """Return the best split at a bin boundary, or None if no valid split has positive gain.

    Categorical levels are scanned in order of their proportion of each class. For two classes this finds
    the optimal subset; for more it is the standard heuristic. If `store_all_levels` is set, the split
    stores the levels of both branches.
    """
    if not search_range.is_category:
        return _find_best_ordered_split(search_range, hist, limits.min_leaf)

    def find_split_by_proportion(proportions: np.ndarray) -> Split | None:
        order = np.argsort(proportions, kind="stable")
        can_split = limits.part_equal_levels or np.diff(proportions[order]) > 0
        return _find_best_ordered_split(
            search_range,
            ClassHistogram(*(field[..., order] for field in hist)),
            limits.min_leaf,
            can_split,
            store_all_levels,
        )

    proportions = (
        hist.counts[1:] if len(hist.counts) == 2 else hist.counts
    ) / hist.counts.sum(axis=0)
    return max(
        filter(None, map(find_split_by_proportion, proportions)),
        key=lambda split: split.merit,
        default=None,
    )


def _find_best_ordered_split(
    search_range: SearchRange,
    hist: ClassHistogram,
    min_leaf: int,
    can_split: np.ndarray | bool = True,
    store_all_levels: bool = False,
) -> Split | None:
    cum_counts, total = _get_cumulative_counts(search_range, hist)
    left_counts = cum_counts[:, 1:]
    left_rows = left_counts.sum(axis=0)
    is_valid = (
        (left_rows >= min_leaf) & (left_rows <= total.sum() - min_leaf) & can_split
    )
    gain = _compute_class_gains(left_rows, left_counts, total).sum(axis=0) * is_valid
    if not gain.any():
        return None

    def build_split_after(bin_index: int) -> Split:
        left = tuple(left_counts[:, bin_index].tolist())
        right = tuple((total[:, 0] - left_counts[:, bin_index]).tolist())
        if not search_range.is_category:
            return Split(
                search_range.feature,
                _get_threshold_after_bin(hist, bin_index),
                None,
                left,
                right,
            )
        branch_levels = np.split(hist.low, [bin_index + 1])
        smaller, larger = (
            reversed(branch_levels) if sum(left) >= sum(right) else branch_levels
        )
        return Split(
            search_range.feature,
            None,
            _to_level_codes(smaller),
            left,
            right,
            (),
            _to_level_codes(larger) if store_all_levels else None,
        )

    candidate_bins = np.flatnonzero(gain >= gain.max() * (1 - ROUNDING_TOLERANCE))
    return max(map(build_split_after, candidate_bins), key=lambda split: split.merit)


def find_best_surrogate(
    search_range: SearchRange, hist: ClassHistogram, split: Split
) -> Surrogate | None:
    """Return the surrogate that best separates class 1 (the rows `split` routes left) from class 0.

    Each categorical level goes to the branch holding most of its rows. Ties go to the larger branch of `split`.
    """
    if search_range.is_category:
        right, left = hist.counts
        goes_left = np.where(left == right, split.default_left, left > right)
        branch_codes = _to_level_codes(hist.low[goes_left]), _to_level_codes(
            hist.low[~goes_left]
        )
        return Surrogate(
            search_range.feature,
            None,
            None,
            int(np.maximum(left, right).sum()),
            *branch_codes
        )
    cum_counts, total = _get_cumulative_counts(search_range, hist)
    counts_below = cum_counts[:, 1:]
    rows_below = counts_below.sum(axis=0)
    matches = counts_below[1] + total[0] - counts_below[0]
    is_valid = (rows_below >= MIN_SURROGATE_BRANCH_ROWS) & (
        rows_below <= total.sum() - MIN_SURROGATE_BRANCH_ROWS
    )
    agreement = np.maximum(matches, total.sum() - matches) * is_valid
    if not agreement.any():
        return None
    best_bin = agreement.argmax()
    below_goes_left = bool(matches[best_bin] == agreement[best_bin])
    return Surrogate(
        search_range.feature,
        _get_threshold_after_bin(hist, best_bin),
        below_goes_left,
        int(agreement[best_bin]),
    )


def compute_gain_upper_bounds(
    search_range: SearchRange, hist: ClassHistogram
) -> np.ndarray:
    """Return an upper bound on the gain of any split inside each bin."""
    cum_counts, total = _get_cumulative_counts(search_range, hist)
    corner_gains = [
        _compute_class_gains(
            cum_counts.sum(axis=0) + class_counts + other_counts,
            cum_counts + class_counts,
            total,
        )
        for class_counts in (0, hist.counts)
        for other_counts in (0, hist.counts.sum(axis=0) - hist.counts)
    ]
    return np.max(corner_gains, axis=0).sum(axis=0)


def compute_agreement_upper_bounds(
    search_range: SearchRange, hist: ClassHistogram
) -> np.ndarray:
    """Return an upper bound on the agreement of any surrogate inside each bin."""
    cum_counts, total = _get_cumulative_counts(search_range, hist)
    matches = cum_counts[1] + total[0] - cum_counts[0]
    return np.maximum(matches + hist.counts[1], total.sum() - matches + hist.counts[0])


def refine_search_ranges(
    search_range: SearchRange,
    hist: ClassHistogram,
    upper_bounds: np.ndarray,
    best_score: float,
    exact_rows: int,
) -> list[SearchRange]:
    """Return subranges covering the multi-value bins whose upper bound reaches `best_score`."""
    cum_counts, total = _get_cumulative_counts(search_range, hist)
    bin_sizes, upper_bounds = hist.counts.sum(axis=0), upper_bounds * (
        1 + ROUNDING_TOLERANCE
    )
    is_candidate = (hist.low < hist.high) & (upper_bounds > best_score)

    # Merge adjacent bins as long as the merged range is small enough for an exact search.
    singleton_ids = -2 - np.arange(len(bin_sizes))
    merged_ids = 2 * cum_counts.sum(axis=0) // exact_rows
    group_ids = np.where(
        is_candidate,
        np.where(bin_sizes > exact_rows // 2, singleton_ids, merged_ids),
        -1,
    )
    edges = [0, *np.flatnonzero(np.diff(group_ids)) + 1, len(group_ids)]
    return [
        search_range._replace(
            exact=bool(bin_sizes[start:end].sum() <= exact_rows),
            low=float(hist.low[start]),
            high=float(hist.high[end - 1]),
            before=tuple(cum_counts[:, start].tolist()),
            total=tuple(total[:, 0].tolist()),
            ceiling=float(upper_bounds[start:end].max()),
        )
        for start, end in pairwise(edges)
        if is_candidate[start]
    ]


def _get_cumulative_counts(
    search_range: SearchRange, hist: ClassHistogram
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative class counts below each bin, and the node's class totals as a column vector."""
    total = np.array(search_range.total or hist.counts.sum(axis=1))
    return (
        np.array(search_range.before)[:, np.newaxis]
        + hist.counts.cumsum(axis=1)
        - hist.counts,
        total[:, np.newaxis],
    )


def _compute_class_gains(
    left_rows: np.ndarray, left_counts: np.ndarray, total: np.ndarray
) -> np.ndarray:
    total_rows = float(total.sum())
    imbalance = left_counts * total_rows - left_rows * total.astype(float)
    return imbalance**2 / np.maximum(
        left_rows * total_rows * (total_rows - left_rows), 1
    )


def _to_level_codes(levels: np.ndarray) -> tuple[int, ...]:
    return tuple(sorted(map(int, levels)))


def _get_threshold_after_bin(hist: ClassHistogram, bin_index: int) -> float:
    lower = float(hist.high[bin_index])
    upper = float(hist.low[bin_index + 1])
    return max(lower / 2 + upper / 2, math.nextafter(lower, upper))
