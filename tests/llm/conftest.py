"""Fixture that forces small test tables through the large-scale code paths."""

import pytest

from fitwright.llm import (
    batches,
    cross_entropy,
    fixity,
    link_counts,
    nn_descent,
    piece_lanes,
    set_tiles,
    stored,
    top_k,
)
from fitwright.operators import joins


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, many_slices: None) -> None:
    """Disable broadcasts, force salted joins, and shrink batches, shards, blocks and cells to a few rows."""
    monkeypatch.setattr(stored, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(batches, "BATCH_BYTES", 4096)
    monkeypatch.setattr(cross_entropy, "TOKENS_PER_SHARD", 500)
    monkeypatch.setattr(cross_entropy, "CHUNKS_PER_POOL", 2)
    monkeypatch.setattr(piece_lanes, "PAIR_SLOT_BITS", 4)
    monkeypatch.setattr(top_k, "VALUES_PER_BLOCK", 1000)
    monkeypatch.setattr(nn_descent, "CELL_PART", 64)
    monkeypatch.setattr(link_counts, "TILE_SIDE", 64)
    monkeypatch.setattr(set_tiles, "TILE_SETS", 16)
    monkeypatch.setattr(fixity, "STRETCH_BYTES", 2000)
