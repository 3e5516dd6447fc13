"""Word tokenization: column expressions, and vectorized byte ranges and hashes for a batch of texts."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from fitwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chain_hashes,
    from_binary_array,
    concat_ranges,
    mix64,
    sliding_reduce,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space and trim the ends. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", " "))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize a column of texts on ASCII whitespace."""
        data, text_bounds = from_binary_array(texts)
        return cls._runs(
            data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def made_of(cls, character_class: str, texts: pa.Array) -> Self:
        """Tokenize texts into runs of a regex character class, which must include all non-ASCII characters."""
        data, text_bounds = from_binary_array(texts)
        in_class = np.array(
            [bool(re.match(character_class, chr(byte))) for byte in range(256)]
        )
        return cls._runs(data, text_bounds, in_class[data])

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_bounds: np.ndarray, is_word_byte: np.ndarray
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. Words are read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = (
            hash_chunks(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        extra_hashes = chain_hashes(
            offsets.view(np.uint64),
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
        )
        return hashes

    def values(self) -> pa.Array:
        """Return the bytes of each word."""
        words_and_gaps = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return words_and_gaps.take(np.arange(1, len(words_and_gaps), 2))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share a code if and only if they are equal."""
        return self.values().dictionary_encode().indices.to_numpy()


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each full sliding window of `length` words."""
    return sliding_reduce(word_hashes, length, chain_hashes)
