"""A vectorised version of the Viterbi pass in `piece_lattice` for batches of short words.

All words advance one character at a time in lockstep. Each follows failure links until it finds a
transition, then follows output links to relax its position with every piece that ends there.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from fitwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from fitwright.llm.piece_lattice import build_automaton, unknown_score

# Log2 of the number of slots in the per-task cache that records whether two pieces may be adjacent.
PAIR_SLOT_BITS = 20


class _PairHashTable:
    """A map from integer pairs to integers with vectorised lookup. Missing keys return -1."""

    def __init__(self, entries: list[tuple[int, int, int]]):
        first, second, values = np.array(entries, np.int64).reshape(-1, 3).T
        self.keys = pd.Index(first << 32 | second)
        self.values = np.append(values, -1)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(first << 32 | second)]


class VectorizedSegmenter:
    """Segments words into `symbols`: the pieces, then their characters that are not pieces themselves.

    The last symbol id, `stranger`, represents any out-of-vocabulary character.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.is_bpe = is_bpe
        self.symbols = [*scores, *sorted(set("".join(scores)) - set(scores))]
        self.stranger = len(self.symbols)
        vocab = {symbol: i for i, symbol in enumerate(self.symbols)}
        self.lengths = np.array([*map(len, self.symbols), 1])
        self.priorities = np.array(
            [*(scores.get(symbol, -np.inf) for symbol in self.symbols), -np.inf]
        )
        self.scores = (
            np.zeros(len(self.lengths))
            if is_bpe
            else self.priorities.clip(unknown_score(scores))
        )

        transitions, failures, outputs = build_automaton(vocab)
        self.steps = _PairHashTable(
            [
                (src, ord(char), dst)
                for src, edges in enumerate(transitions)
                for char, dst in edges.items()
            ]
        )
        self.failures = np.array(failures)
        self.longest = np.array(
            [vocab[output[0]] if output else self.stranger for output in outputs]
        )
        self.shorter = np.full(len(self.lengths), -1)
        self.shorter[self.longest] = [
            vocab[output[3][0]] if output and output[3] else -1 for output in outputs
        ]

        self.spellings = np.array(
            [*(vocab[char] for char in "".join(self.symbols)), self.stranger]
        )
        self.spelling_starts = lengths_to_offsets(self.lengths)
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        self.merges = _PairHashTable(
            [
                (vocab[a], vocab[b], vocab[a + b])
                for a, b in splits
                if {a, b} <= vocab.keys()
            ]
        )

    def cut(
        self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the non-empty words at `starts`, returning each symbol's last character index and its id."""
        # Each word has one DP cell before its first character and one after every character.
        offsets = lengths_to_offsets(lengths + 1)
        best_scores = np.full(offsets[-1], -np.inf)
        backpointers = np.full(offsets[-1], self.stranger, np.int32)
        best_scores[offsets[:-1]] = 0
        word_idx = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        for pos in range(lengths.max(initial=0)):
            is_active = lengths[word_idx] > pos
            word_idx = word_idx[is_active]
            states = self._advance(states[is_active], chars[starts[word_idx] + pos])
            self._relax(
                best_scores,
                backpointers,
                offsets[word_idx] + pos + 1,
                self.longest[states],
            )

        on_path = np.zeros(offsets[-1], bool)
        cells = offsets[1:] - 1
        start_cells = offsets[:-1]
        while len(cells):
            on_path[cells] = True
            cells = cells - self.lengths[backpointers[cells]]
            cells, start_cells = (
                cells[cells > start_cells],
                start_cells[cells > start_cells],
            )
        return concat_ranges(starts - 1, lengths + 1)[on_path], backpointers[on_path]

    def _advance(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        next_states = self.steps.get(states, chars)
        failed = np.flatnonzero(next_states < 0)
        while len(failed := failed[(next_states[failed] < 0) & (states[failed] > 0)]):
            states[failed] = self.failures[states[failed]]
            next_states[failed] = self.steps.get(states[failed], chars[failed])
        return next_states.clip(0)

    def _relax(
        self,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
        cells: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        while len(cells):
            prev_cells = cells - self.lengths[symbols]
            scores = best_scores[prev_cells] + self.scores[symbols]
            improved = np.flatnonzero(scores > best_scores[cells])
            next_symbols = self.shorter[symbols]
            if self.is_bpe:
                improved = improved[
                    self._may_follow(
                        backpointers[prev_cells[improved]], symbols[improved]
                    )
                ]
                # A valid BPE step scores 0, which is the maximum, so skip the shorter pieces.
                next_symbols[improved] = -1
            best_scores[cells[improved]], backpointers[cells[improved]] = (
                scores[improved],
                symbols[improved],
            )
            cells = cells[next_symbols >= 0]
            symbols = next_symbols[next_symbols >= 0]

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds the last pair hashed to it, with the result in the lowest bit."""
        return np.full(2**PAIR_SLOT_BITS, -1)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64
            >> np.uint64(64 - PAIR_SLOT_BITS)
        ).view(np.int64)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        entries[misses] = (
            new_keys << 1 | self._survive_merging(*np.divmod(new_keys, 2**32))
        )[inverse]
        self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _survive_merging(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE (highest priority first, then leftmost) rebuilds each symbol pair from its characters."""
        interleaved = np.column_stack([left, right]).ravel()
        parts = self.spellings[
            concat_ranges(self.spelling_starts[interleaved], self.lengths[interleaved])
        ]
        pair_ids = lengths_to_segment_ids(self.lengths[left] + self.lengths[right])
        is_valid = np.zeros(len(left), bool)
        while len(parts):
            offsets = find_run_offsets(pair_ids)
            sizes = np.diff(offsets)
            last_idx = offsets[1:] - 1
            merged = self.merges.get(parts, np.roll(parts, -1))
            merged[last_idx] = -1
            max_priority = np.maximum.reduceat(self.priorities[merged], offsets[:-1])
            can_merge = max_priority > -np.inf
            is_valid[pair_ids[last_idx]] = (sizes == 2) & (
                parts[last_idx] == right[pair_ids[last_idx]]
            )

            merge_idx = np.flatnonzero(
                self.priorities[merged] == np.repeat(max_priority, sizes)
            )
            merge_idx = merge_idx[find_run_offsets(pair_ids[merge_idx])[:-1]][can_merge]
            parts[merge_idx] = merged[merge_idx]
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[merge_idx + 1] = False
            parts = parts[keep_mask]
            pair_ids = pair_ids[keep_mask]
        return is_valid
