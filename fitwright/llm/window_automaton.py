"""An Aho-Corasick automaton (1975) whose patterns are sequences of whole words.

Each word is encoded as two symbols that represent its index in the pattern vocabulary, and all out-of-vocabulary
words share one extra index. The first and second symbols come from disjoint alphabets, so matches always align
with word boundaries. The automaton has at most two states per pattern word, regardless of word length.
"""

import math
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow.compute as pc

from fitwright.llm.words import TokenizedTexts


class Matches(NamedTuple):
    """Pattern `pattern[i]` occurs in text `text[i]`, spanning `length[i]` words from word `first[i]` of the batch."""

    text: np.ndarray
    pattern: np.ndarray
    first: np.ndarray
    length: np.ndarray


class WindowAutomaton:
    """Finds all occurrences of distinct, non-empty patterns, including overlapping and nested matches."""

    def __init__(self, patterns: TokenizedTexts):
        encoded_words = patterns.values().dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        self._lengths = patterns.counts
        self._alphabet = math.isqrt(len(self._vocabulary)) + 1
        self._machine = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        symbols = self._spell(encoded_words.indices.to_numpy())
        for pattern_id, (start, end) in enumerate(pairwise(2 * patterns.bounds)):
            self._machine.add_word(symbols[start:end], pattern_id)
        self._machine.make_automaton()

    def scan(self, words: TokenizedTexts) -> Matches:
        """Scan all texts of a batch in one pass, and return the matches ordered by end position."""
        word_ids = (
            pc.index_in(words.values(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        raw_matches = (
            self._machine.iter(self._spell(word_ids)) if len(self._machine) else ()
        )
        last_symbols, pattern_ids = (
            np.fromiter(chain.from_iterable(raw_matches), np.int64).reshape(-1, 2).T
        )
        last_words = last_symbols // 2
        lengths = self._lengths[pattern_ids]
        text_ids = np.searchsorted(words.bounds, last_words, "right") - 1
        first_words = last_words + 1 - lengths
        in_one_text = first_words >= words.bounds[text_ids]
        return Matches(
            *(
                column[in_one_text]
                for column in (text_ids, pattern_ids, first_words, lengths)
            )
        )

    def _spell(self, word_ids: np.ndarray) -> str:
        high, low = np.divmod(word_ids, self._alphabet)
        return (
            np.column_stack([1 + high, 1 + self._alphabet + low])
            .astype("<u2")
            .tobytes()
            .decode("utf-16-le")
        )
