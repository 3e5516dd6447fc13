"""Relative Lempel-Ziv parsing of one word sequence against indexed reference blocks (Kuruppu et al., 2010)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fitwright.llm.arrays import concat_ranges, mix64
from fitwright.llm.words import hash_ngrams


class Factor(NamedTuple):
    """A match of `length` words between position `start` and reference position `source`."""

    start: int
    length: int
    source: int


class LempelZivParser:
    """Parses ranges of an array of word codes against reference ranges of the same array.

    Only factors of at least `min_length` words are reported, so reference positions are indexed by the
    hash of their first `min_length` words, and shorter factors are skipped as literals.
    """

    def __init__(self, codes: np.ndarray, min_length: int):
        self.codes = codes
        self.min_length = min_length
        self.keys = hash_ngrams(
            mix64(codes.astype(np.uint64) + np.uint64(1)), min_length
        )

    def factors(
        self, start: int, end: int, block_bounds: np.ndarray
    ) -> Iterator[Factor]:
        """Yield the factors of `codes[start:end]` relative to the reference blocks delimited by `block_bounds`.

        Each factor is the longest match at its start position. A plain greedy parse would resume at its end
        and miss a match that starts inside it and extends less than `min_length` words beyond it. To avoid
        this, every boundary is checked for matches that span it, and the last one becomes the next factor.
        """
        sources, block_ends = self._index(block_bounds)
        reference_keys = self.keys[sources]
        query_keys = self.keys[start : max(start, end - self.min_length + 1)]
        low = np.searchsorted(reference_keys, query_keys, "left")
        high = np.searchsorted(reference_keys, query_keys, "right")
        seeds = start + np.flatnonzero(low < high)
        boundary = start
        while len(
            seeds := seeds[
                np.searchsorted(seeds, boundary - self.min_length, "right") :
            ]
        ):
            seed_idx = max(np.searchsorted(seeds, boundary, "right") - 1, 0)
            hits = slice(low[seeds[seed_idx] - start], high[seeds[seed_idx] - start])
            factor = self._longest(
                int(seeds[seed_idx]), end, sources[hits], block_ends[hits]
            )
            if factor.length >= self.min_length:
                yield factor
                boundary = factor.start + factor.length
            else:
                seeds = np.delete(seeds, seed_idx)

    def _index(self, block_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the reference positions that fit `min_length` words, sorted by key, and each one's block end."""
        counts = np.maximum(np.diff(block_bounds) - self.min_length + 1, 0)
        sources = concat_ranges(block_bounds[:-1], counts)
        order = np.argsort(self.keys[sources], kind="stable")
        return sources[order], np.repeat(block_bounds[1:], counts)[order]

    def _longest(
        self, start: int, end: int, sources: np.ndarray, block_ends: np.ndarray
    ) -> Factor:
        """Return the longest match among `sources`, comparing word codes rather than hashes."""
        best = Factor(start, 0, 0)
        max_lengths = np.minimum(block_ends - sources, end - start)
        while len(sources):
            source = int(sources[0])
            max_length = int(max_lengths[0])
            mismatches = (
                self.codes[start : start + max_length]
                != self.codes[source : source + max_length]
            )
            length = int(mismatches.argmax()) if mismatches.any() else max_length
            if length > best.length:
                best = Factor(start, length, source)
            # Prune candidates: a longer match must extend at least one word past the best and match on that word.
            candidates = 1 + np.flatnonzero(max_lengths[1:] > best.length)
            if len(candidates):
                candidates = candidates[
                    self.codes[sources[candidates] + best.length]
                    == self.codes[start + best.length]
                ]
            sources = sources[candidates]
            max_lengths = max_lengths[candidates]
        return best
