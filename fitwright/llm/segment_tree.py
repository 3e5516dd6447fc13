"""Segment tree over a single text, storing character and token counts per run of pre-tokens and their subtree sums."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

# A leaf ends at the first safe split point after this many characters.
LEAF_CHARS = 128

# Pre-tokens never extend from a non-whitespace character into whitespace and use no lookbehind, so the
# text on either side of such a boundary can be tokenised independently.
_SAFE_SPLIT_PATTERN = re.compile(r"\S[\x20\x09-\x0D]")

TokenCounter = Callable[[str], int]


class Edit(NamedTuple):
    """An edit that replaces `text[start:end]` with `replacement`."""

    start: int
    end: int
    replacement: str


@dataclass
class _EditRegion:
    """The leaves `first` to `last` (inclusive), which cover `text[start:end]`, and the edits within them."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def splice_edits(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return `text[start:end]` with the edits applied. Edits must be sorted, non-overlapping and within that range."""
    pieces = []
    for edit in edits:
        pieces += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join(pieces) + text[start:end]


def split_into_leaves(text: str) -> list[str]:
    """Split the text into chunks at pre-token boundaries."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + LEAF_CHARS - 1)
        end = boundary.start() + 1 if boundary else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


@dataclass
class SegmentTree:
    """Two array-backed complete binary sum trees. Node 1 is the root, and node `i` has children `2i` and `2i + 1`.

    The second half of each list holds the leaves in text order. Unused leaves are 0.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count_tokens: TokenCounter) -> Self:
        """Build the tree by tokenising the full text."""
        leaves = split_into_leaves(text)
        return cls(
            _sums(list(map(len, leaves))), _sums(list(map(count_tokens, leaves)))
        )

    @property
    def total(self) -> int:
        """The token count of the full text."""
        return self.tokens[1]

    def edit(self, text: str, edits: Iterable[Edit], count_tokens: TokenCounter) -> int:
        """Update the tree for sorted, non-overlapping edits and return the number of characters re-encoded.

        Regardless of the number of edits, no leaf is encoded twice and the tree is rebuilt at most once.
        """
        regions = self._regions(len(text), edits)
        leaves = [
            split_into_leaves(
                splice_edits(text, region.edits, region.start, region.end)
            )
            for region in regions
        ]
        _replace(
            self.chars,
            regions,
            [list(map(len, region_leaves)) for region_leaves in leaves],
        )
        _replace(
            self.tokens,
            regions,
            [list(map(count_tokens, region_leaves)) for region_leaves in leaves],
        )
        return sum(len(leaf) for region_leaves in leaves for leaf in region_leaves)

    def _regions(self, text_length: int, edits: Iterable[Edit]) -> list[_EditRegion]:
        """Return the leaf ranges that cover the edits plus one character on either side.

        The characters on both sides of each region boundary are therefore unchanged, so it remains a safe split point.
        """
        regions: list[_EditRegion] = []
        for edit in edits:
            first, start = self._leaf_at(max(edit.start - 1, 0))
            last, last_start = self._leaf_at(min(edit.end, text_length - 1))
            if not regions or regions[-1].last < first:
                regions.append(_EditRegion(first, last, start, start, []))
            regions[-1].last, regions[-1].end = last, last_start + self.chars[last]
            regions[-1].edits.append(edit)
        return regions

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing `position`, or of the first leaf for empty text."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start


def _sums(leaves: Sequence[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * capacity + [*leaves] + [0] * (capacity - len(leaves))
    _update_ancestors(nodes, capacity, 2 * capacity - 1)
    return nodes


def _replace(
    nodes: list[int], regions: Sequence[_EditRegion], leaves: Sequence[list[int]]
) -> None:
    """Replace each region's leaves in place, or rebuild the tree if the new leaves overflow any region."""
    if all(
        len(region_leaves) <= region.last + 1 - region.first
        for region, region_leaves in zip(regions, leaves)
    ):
        for region, region_leaves in zip(regions, leaves):
            nodes[region.first : region.last + 1] = region_leaves + [0] * (
                region.last + 1 - region.first - len(region_leaves)
            )
            _update_ancestors(nodes, region.first, region.last)
        return
    merged_leaves, cursor = [], len(nodes) // 2
    for region, region_leaves in zip(regions, leaves):
        merged_leaves += nodes[cursor : region.first] + region_leaves
        cursor = region.last + 1
    nodes[:] = _sums(list(filter(None, merged_leaves + nodes[cursor:])))


def _update_ancestors(nodes: list[int], first: int, last: int) -> None:
    """Recompute the sums for all ancestors of the leaves `first` to `last` (inclusive)."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
