"""Int8 quantisation of vector directions, with the angular error of each code.

A search that replicates every vector to many tasks can send the quantised codes instead. By the triangle
inequality, the angle between two codes differs from the true angle by at most the sum of their errors. Only pairs
within that narrow margin of the threshold need to be checked against the full vectors.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from fitwright.llm.arrays import from_binary_array, to_binary_array
from fitwright.llm.vectors import to_unit_matrix


class CosineBounds(NamedTuple):
    """Cosine cutoffs for pairs of codes: below `possible` rules out a match, and above `sure` guarantees one."""

    possible: float
    sure: float

    @classmethod
    def around(cls, threshold: float, max_error: float, dim: int) -> Self:
        """Compute the bounds for codes with angular error up to `max_error`, allowing for float32 rounding."""
        angle = math.acos(threshold)
        tolerance = (dim + 8) * float(np.finfo(np.float32).eps)
        return cls(
            math.cos(min(angle + 2 * max_error, math.pi)) - tolerance,
            math.cos(max(angle - 2 * max_error, 0)) + tolerance,
        )


def encode_directions(
    vectors: pa.Array, dim: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Quantise finite, non-zero vectors, returning their codes and angular errors.

    All vectors first get the same rotation: random sign flips followed by a Hartley transform. This preserves
    angles and spreads a dominant component across all dimensions, so smaller components are not rounded to zero.
    """
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], dim)
    spectrum = np.fft.fft(to_unit_matrix(vectors, dim) * signs, norm="ortho")
    rotated = spectrum.real - spectrum.imag
    quantized = np.rint(rotated * (127 / np.abs(rotated).max(axis=1, keepdims=True)))
    errors = 2 * np.arcsin(
        np.linalg.norm(_normalize_rows(quantized) - rotated, axis=1) / 2
    )
    return (
        to_binary_array(
            quantized.astype(np.int8).ravel(), dim * np.arange(len(quantized) + 1)
        ),
        errors,
    )


def decode_directions(codes: pa.Array, dim: int) -> np.ndarray:
    """Decode each code into a float32 unit vector."""
    return _normalize_rows(
        from_binary_array(codes)[0].view(np.int8).reshape(-1, dim).astype(np.float32)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
