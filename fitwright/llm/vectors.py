"""Column expressions and NumPy matrix conversions for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from fitwright.llm.arrays import from_lists


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite. The result is never null."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Returns null for a vector that is not finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_unit_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors into a double-precision matrix, avoiding overflow."""
    matrix = to_padded_matrix(vectors, width).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
