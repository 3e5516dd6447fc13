"""Segment a string into pieces with a single Viterbi pass driven by an Aho-Corasick automaton.

At each character, the automaton's output links enumerate the pieces that end there, and each piece
relaxes the best score at that position. The lattice is never materialised.

A unigram model scores a path as the sum of its piece scores. BPE scores are merge priorities instead,
and the BPE result is the unique path on which every adjacent pair of pieces is reproduced by merging
its own characters. A BPE step therefore scores 0 if it forms such a pair with the previous piece and
negative infinity otherwise, so the same pass matches standard BPE merging exactly.
"""

import math
from collections import deque
from collections.abc import Mapping
from functools import lru_cache, partial

PAIR_CACHE_SIZE = 2**18

# Subtracted from a unigram model's lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10

# A piece, its length, its score, and the output link to the longest piece that is a proper suffix of it.
Output = tuple[str, int, float, "Output"] | None
Automaton = tuple[list[dict[str, int]], list[int], list[Output]]


def build_automaton(scores: Mapping[str, float]) -> Automaton:
    """Build the transitions, failure link and longest output of every Aho-Corasick state. State 0 is the root."""
    transitions: list[dict[str, int]] = [{}]
    piece_by_state = {}
    for piece in scores:
        state = 0
        for char in piece:
            if char not in transitions[state]:
                transitions[state][char] = len(transitions)
                transitions.append({})
            state = transitions[state][char]
        piece_by_state[state] = piece

    failures = [0] * len(transitions)
    outputs = [None] * len(transitions)
    queue = deque(transitions[0].values())
    while queue:
        state = queue.popleft()
        suffix_output = outputs[failures[state]]
        piece = piece_by_state.get(state)
        outputs[state] = (
            (piece, len(piece), scores[piece], suffix_output)
            if piece
            else suffix_output
        )
        for char, child in transitions[state].items():
            fallback = failures[state]
            while fallback and char not in transitions[fallback]:
                fallback = failures[fallback]
            failures[child] = transitions[fallback].get(char, 0)
            queue.append(child)
    return transitions, failures, outputs


def unknown_score(scores: Mapping[str, float]) -> float:
    """Return the unigram score of an out-of-vocabulary character."""
    return min(scores.values(), default=0) - _UNKNOWN_PENALTY


class LatticeSegmenter:
    """Finds the best segmentation of a string. A character not covered by any piece becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], automaton: Automaton, is_bpe: bool):
        self.scores, self.automaton = scores, automaton
        self.unknown = 0.0 if is_bpe else unknown_score(scores)
        self.may_follow = (
            lru_cache(PAIR_CACHE_SIZE)(partial(_is_valid_bpe_pair, scores))
            if is_bpe
            else lambda *_: True
        )

    @staticmethod
    def tables(
        scores: Mapping[str, float], is_bpe: bool
    ) -> tuple[Mapping[str, float], Automaton, bool]:
        """Return the constructor arguments as plain values that can be broadcast."""
        return (
            scores,
            build_automaton(dict.fromkeys(scores, 0.0) if is_bpe else scores),
            is_bpe,
        )

    def cut(self, text: str) -> list[str]:
        """Segment `text` into pieces, breaking ties in favour of the longer last piece."""
        (transitions, failures, outputs), may_follow, scores = (
            self.automaton,
            self.may_follow,
            self.scores,
        )
        state, best_scores, backpointers = 0, [0.0], [""]
        for char in text:
            while state and char not in transitions[state]:
                state = failures[state]
            state = transitions[state].get(char, 0)
            output = outputs[state]
            max_score = -math.inf
            best_piece = char
            while output:
                piece, length, score, output = output
                score += best_scores[-length]
                if score > max_score and may_follow(backpointers[-length], piece):
                    max_score, best_piece = score, piece
            if (
                char not in scores
                and best_scores[-1] + self.unknown > max_score
                and may_follow(backpointers[-1], char)
            ):
                max_score = best_scores[-1] + self.unknown
                best_piece = char
            best_scores.append(max_score)
            backpointers.append(best_piece)

        pieces, end = [], len(text)
        while end:
            pieces.append(backpointers[end])
            end -= len(backpointers[end])
        return pieces[::-1]


def _is_valid_bpe_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Check whether BPE (highest priority first, then leftmost) rebuilds the two pieces from their characters."""
    parts = list(left + right)
    while len(parts) > 1:
        priorities = [scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        if max(priorities) == -math.inf:
            break
        merge_idx = priorities.index(max(priorities))
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return parts == ([left, right] if left else [right])
