"""Varint encoding of non-negative integer sequences, which reduces shuffle size compared with 8-byte integers."""

import numpy as np
import pyarrow as pa

from fitwright.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each sequence as one binary value of LEB128 varints (7 bits per byte, least significant first)."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] &= _CONTINUATION_BIT - 1
    return to_binary_array(data, offsets[bounds])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and bounds."""
    data, byte_bounds = from_binary_array(column)
    last_byte_idx = np.flatnonzero(data < _CONTINUATION_BIT)
    sizes = np.diff(last_byte_idx, prepend=-1)
    values = data[last_byte_idx].astype(np.int64)
    for offset in range(1, sizes.max(initial=0)):
        remaining = np.flatnonzero(sizes > offset)
        values[remaining] = (
            values[remaining] << 7
            | data[last_byte_idx[remaining] - offset] & _CONTINUATION_BIT - 1
        )
    return values, np.searchsorted(last_byte_idx, byte_bounds)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode and pack sequences, which must be non-empty and ascending."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_ascending(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_ascending` into the original values and bounds."""
    deltas, bounds = unpack(column)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums - np.repeat((prefix_sums - deltas)[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
