"""Product quantisation of embeddings to one byte per subvector (Jégou, Douze and Schmid 2011).

Components are floored to integers, so all arithmetic is exact and results do not depend on row order or
partitioning. This leaves few distinct values per dimension, so each dimension is dictionary-encoded, with a
lookup table of squared differences between its values and every centroid in its codebook. Subvector distances
are then sums of table rows gathered by dictionary code, which requires no multiplication.

Each training iteration is a single pass that shuffles no vectors: only codebook-sized partial sums are merged.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, size

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import (
    from_binary_array,
    from_lists,
    lengths_to_segment_ids,
    to_binary_array,
)
from fitwright.llm.batches import Batches, add_columns
from fitwright.llm.vectors import is_finite, to_padded_matrix
from fitwright.operators.blocks import MatrixBlocks, add_each, matrix_to_vectors
from fitwright.sources.parameters import load_parameters, save_parameters

# Caps the lookup table size per subspace, and therefore the number of vectors that share dictionaries.
TABLE_CELLS = 2**20

_MAX_CODEBOOK_SIZE = 256
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class ProductQuantizer:
    """Integer `codebooks` indexed by (subspace, centroid, dimension), for components scaled as `floor(scale * x)`."""

    scale: int
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        parts: int = 16,
        entries: int = 64,
        rounds: int = 2,
        scale: int = 256,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Self:
        """Train the codebooks with k-means on all non-null vectors whose components are finite.

        Vectors are zero-padded to the longest length, rounded up to a multiple of `parts`. Centroids are
        initialised from the vectors with the `entries` smallest ids (nulls last), or all vectors if there are fewer.
        Each iteration assigns every subvector to its nearest centroid (lowest index on ties) and updates each
        centroid to the floored mean of its subvectors. Centroids of empty clusters are left unchanged.
        Duplicate rows are counted every time, and empty input produces empty codebooks.
        """
        if not (
            1 <= min(parts, entries, scale)
            and entries <= _MAX_CODEBOOK_SIZE
            and rounds >= 0
        ):
            raise ValueError(
                f"Parts, scale and entries must be positive, with at most {_MAX_CODEBOOK_SIZE} entries."
            )
        vectors_df = embeddings.select(
            as_column(id_column).alias("id"), as_column(vector_column).alias("vector")
        )
        valid_df = vectors_df.where(is_finite(col("vector")))
        subvector_dim = math.ceil(
            (valid_df.agg(F.max(size("vector"))).first()[0] or 1) / parts
        )
        seeds = (
            valid_df.orderBy(asc_nulls_last("id"), "vector")
            .limit(entries)
            .toArrow()["vector"]
            .combine_chunks()
        )

        initial_centroids = _quantize_matrix(
            to_padded_matrix(seeds, parts * subvector_dim), scale
        )
        quantizer = cls(
            scale, initial_centroids.reshape(-1, parts, subvector_dim).swapaxes(0, 1)
        )
        for _ in range(rounds if len(seeds) else 0):
            quantizer = quantizer._moved_to_means(vectors_df.select("vector"))
        return quantizer

    def encode(
        self, embeddings: DataFrame, vector_column: str = "embedding"
    ) -> DataFrame:
        """Add `code` (one byte per subvector, indexing its nearest centroid) and `error` (total squared distance).

        Both are null if the vector is null, has more dimensions than the codebooks, or has a null or non-finite
        component. Components of any magnitude are encoded exactly, but `error` is null if it overflows int64.
        """

        def encode_batch(vectors: pa.Array) -> list:
            return [
                pa.concat_arrays(column)
                for column in zip(*map(self._encode, self._strips(vectors)))
            ]

        return add_columns(
            embeddings,
            [as_column(vector_column)],
            encode_batch,
            "code binary, error bigint",
        )

    def decode(self, encoded_df: DataFrame, code_column: str = "code") -> DataFrame:
        """Add `decoded`, the vector rebuilt from its centroids' quantisation bin midpoints. Null codes give null."""
        parts, _, subvector_dim = self.codebooks.shape
        midpoints = ((2 * self.codebooks + 1) / (2 * self.scale)).astype(np.float64)

        def decode_batch(codes: pa.Array) -> list:
            centroids = midpoints[
                np.arange(parts), from_binary_array(codes)[0].reshape(-1, parts)
            ]
            valid_mask = codes.is_valid().to_numpy(zero_copy_only=False)
            return [
                _scatter_with_nulls(
                    valid_mask,
                    matrix_to_vectors(centroids.reshape(-1, parts * subvector_dim)),
                )
            ]

        return add_columns(
            encoded_df, [as_column(code_column)], decode_batch, "decoded array<double>"
        )

    def digest(self) -> str:
        """Return the SHA-256 of the comma-joined decimal codebook values. Codes are comparable only if it matches."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the quantizer to a new directory."""
        save_parameters(
            spark, path, [self.scale, self.codebooks.shape, self.codebooks.ravel()]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a quantizer written by `save`."""
        scale, (parts, entries, subvector_dim), components = load_parameters(
            spark, path
        )
        codebooks = np.array(components, object).reshape(parts, entries, subvector_dim)
        return cls(
            scale,
            (
                codebooks.astype(np.int64)
                if _fits_in_int64(codebooks, parts * subvector_dim)
                else codebooks
            ),
        )

    def _moved_to_means(self, vectors_df: DataFrame) -> Self:
        def read_subvectors(batches: Batches) -> Iterator[np.ndarray]:
            return (
                self._cut(chunk)[1]
                for batch in batches
                for chunk in self._strips(batch.column(0))
            )

        def compute_partial_sums(cut: np.ndarray) -> list[np.ndarray]:
            sums = np.zeros(self.codebooks.shape, cut.dtype)
            counts = np.zeros(self.codebooks.shape[:2], np.int64)
            centroid_indices = np.arange(len(self.codebooks)), self._nearest(cut)[0]
            np.add.at(sums, centroid_indices, cut)
            np.add.at(counts, centroid_indices, 1)
            return [sums.astype(object), counts[..., np.newaxis]]

        sums, counts = MatrixBlocks(vectors_df, read=read_subvectors).fold(
            compute_partial_sums, add_each
        )
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.codebooks)
        return replace(
            self,
            codebooks=(
                means.astype(np.int64)
                if _fits_in_int64(means, means[:, 0].size)
                else means
            ),
        )

    def _strips(self, vectors: pa.Array) -> Iterator[pa.Array]:
        chunk_size = TABLE_CELLS // max(self.codebooks[0].size, 1) + 1
        return (
            vectors.slice(start, chunk_size)
            for start in range(0, len(vectors), chunk_size)
        )

    def _cut(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the encodable vectors and their integer subvectors, indexed by (row, subspace, dimension)."""
        (parts, entries, subvector_dim), (values, lengths) = (
            self.codebooks.shape,
            from_lists(vectors),
        )
        valid_mask = (
            vectors.is_valid().to_numpy(zero_copy_only=False)
            & (lengths <= parts * subvector_dim)
            & (entries > 0)
        )
        valid_mask[lengths_to_segment_ids(lengths)[~np.isfinite(values)]] = False
        matrix = to_padded_matrix(vectors.filter(valid_mask), parts * subvector_dim)
        return valid_mask, _quantize_matrix(matrix, self.scale).reshape(
            -1, parts, subvector_dim
        )

    def _nearest(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index for each subvector in `cut`, and the total squared distance per row."""
        nearest = np.zeros(cut.shape[:2], np.uint8)
        errors = np.zeros(len(cut), np.result_type(cut, self.codebooks))
        for subspace, codebook in enumerate(self.codebooks if len(cut) else ()):
            distances = compute_subvector_distances(cut[:, subspace], codebook)
            nearest[:, subspace] = distances.argmin(axis=1)
            errors += distances[np.arange(len(cut)), nearest[:, subspace]]
        return nearest, errors

    def _encode(self, vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
        valid_mask, subvectors = self._cut(vectors)
        nearest, errors = self._nearest(subvectors)
        codes = to_binary_array(
            nearest.ravel(), np.arange(len(subvectors) + 1) * len(self.codebooks)
        )
        int64_errors = pa.array(
            np.minimum(errors, _INT64_MAX).astype(np.int64), mask=errors > _INT64_MAX
        )
        return _scatter_with_nulls(valid_mask, codes), _scatter_with_nulls(
            valid_mask, int64_errors
        )


def compute_subvector_distances(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row of `parts` to each centroid, using per-dimension lookup tables."""
    distances = np.zeros((len(parts), len(codebook)), np.result_type(parts, codebook))
    for values, centroid_values in zip(parts.T, codebook.T):
        dictionary, codes = np.unique(values, return_inverse=True)
        distances += ((dictionary[:, np.newaxis] - centroid_values) ** 2).take(
            codes, axis=0
        )
    return distances


def _quantize_matrix(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Return `floor(scale * x)` as int64, or as Python integers if squared distances could overflow int64."""
    doubles = matrix.astype(np.float64)
    if _fits_in_int64(doubles, matrix.shape[1] * scale**2):
        return np.floor(doubles * scale).astype(np.int64)

    def quantize_value(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * scale
        )

    return np.array(
        [list(map(quantize_value, row)) for row in doubles.tolist()], object
    )


def _fits_in_int64(values: np.ndarray, n_terms: int) -> bool:
    """Check that a sum of `n_terms` squared differences of `values` fits in int64, with headroom for rounding."""
    return np.abs(values).max(initial=0) < math.sqrt(_INT64_MAX / n_terms) / 4


def _scatter_with_nulls(valid_mask: np.ndarray, values: pa.Array) -> pa.Array:
    """Scatter `values` to the positions where `valid_mask` is true, and fill the rest with nulls."""
    return values.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))
