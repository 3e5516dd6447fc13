"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first breaks up
the structure of the data, and the second is reused for every coordinate, circularly shifted by one each time.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fitwright.llm.arrays import lengths_to_offsets, chain_hashes, concat_ranges
from fitwright.llm.words import TokenizedTexts, hash_ngrams

# Shingles are hashed to this many slots before they are permuted. Collisions can only add candidates.
HASH_UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text without words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingles = hash_ngrams(padded_hashes, shingle_size).view(np.int64)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(padded_offsets, shingle_counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def draw_permutations(seed: int) -> np.ndarray:
    """Generate the two random permutations of the hash universe."""
    rng = np.random.default_rng(seed)
    return np.stack(
        [rng.permutation(HASH_UNIVERSE_SIZE), rng.permutation(HASH_UNIVERSE_SIZE)]
    ).astype(np.uint32)


def compute_signatures(
    shingle_sets: list[np.ndarray], permutations: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature per set. Coordinate `k` is the minimum of `second[(first[shingle] + k) % HASH_UNIVERSE_SIZE]`."""
    first, second = permutations
    # All shifts of a slot are adjacent in memory, so each shingle costs one contiguous read.
    shifted = sliding_window_view(
        np.concatenate([second, second[: num_hashes - 1]]), num_hashes
    )
    signatures = np.full((len(shingle_sets), num_hashes), HASH_UNIVERSE_SIZE, np.uint32)
    for signature, shingles in zip(signatures, shingle_sets):
        slots = first[shingles & (HASH_UNIVERSE_SIZE - 1)]
        for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted[slots[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets are candidates if their signatures match in all `rows` coordinates of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int, miss_probability: float
    ) -> Self:
        """Choose the fewest bands that keep the false negative rate at the threshold within `miss_probability`."""
        if threshold == 1:
            return cls(1, rows)
        return cls(
            math.ceil(math.log(miss_probability) / math.log1p(-(threshold**rows))), rows
        )

    def keys(
        self, shingle_sets: list[np.ndarray], permutations: np.ndarray
    ) -> np.ndarray:
        """Return one row of bucket keys per set, each a hash of a band's number and coordinates."""
        bands = compute_signatures(
            shingle_sets, permutations, self.bands * self.rows
        ).reshape(len(shingle_sets), self.bands, self.rows)
        band_numbers = np.arange(1, self.bands + 1, dtype=np.uint64)
        return reduce(chain_hashes, np.moveaxis(bands, 2, 0), band_numbers).view(
            np.int64
        )
