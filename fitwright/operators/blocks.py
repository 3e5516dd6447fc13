"""Dense linear algebra aggregations over numeric rows, processed as NumPy matrices.

Each partition reduces its rows to a model-sized partial result. When there are many partitions,
Spark merges the partial results in an extra stage, so the driver collects a bounded number of them.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

VALUES_PER_BLOCK = 2**20
COLLECTED_PARTIALS = 64
_CHUNK_ROWS = 2048

Partial = TypeVar("Partial")
Batches = Iterable[pa.RecordBatch]
Matrices = Iterator[np.ndarray]

_PARTIAL_SCHEMA = "source int, partial binary"


def to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric and fixed-length array columns into a matrix, converting nulls to NaN."""
    arrays = [
        (
            vectors_to_matrix(column)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for column in rows.columns
    ]
    return np.column_stack(arrays).astype(np.float64, copy=False)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _read_rows(batches: Batches) -> Matrices:
    return (to_matrix(batch) for batch in batches if batch.num_rows)


def _unpack_blocks(batches: Batches) -> Matrices:
    for batch in batches:
        for n_rows, values in zip(batch["rows"].to_pylist(), batch["values"]):
            yield np.frombuffer(values.as_buffer()).reshape(-1, n_rows).T


def _pack_blocks(batches: Batches, grouped: bool) -> Iterator[pa.RecordBatch]:
    """Pack rows into column-major blocks, because most passes read one feature at a time."""

    def build_block(chunks: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.concatenate(chunks)
        return pa.record_batch(
            {
                "rows": [len(matrix)],
                "values": [np.ascontiguousarray(matrix.T).tobytes()],
            }
        )

    buffer: list[np.ndarray] = []
    for matrix in _read_rows(batches):
        if sum(chunk.size for chunk in buffer) >= VALUES_PER_BLOCK:
            split_index = (
                np.count_nonzero(matrix[:, 0] == buffer[-1][-1, 0]) if grouped else 0
            )
            if split_index < len(matrix):
                yield build_block([*buffer, matrix[:split_index]])
                buffer, matrix = [], matrix[split_index:]
        buffer.append(matrix)
    if buffer:
        yield build_block(buffer)


@dataclass(frozen=True)
class MatrixBlocks:
    """A numeric DataFrame whose rows are processed as matrices of bounded size."""

    table: DataFrame
    partitions: int | None = None
    read: Callable[[Batches], Matrices] = _read_rows

    def map(self, task: Callable[[np.ndarray], Batches], schema: str) -> DataFrame:
        """Apply `task` to each matrix and return the resulting Arrow batches as a DataFrame."""
        read = self.read
        return self.table.mapInArrow(
            lambda batches: chain.from_iterable(map(task, read(batches))), schema
        )

    def fold(
        self,
        task: Callable[[np.ndarray], Partial],
        merge: Callable[[Partial, Partial], Partial],
    ) -> Partial | None:
        """Apply `task` to each matrix and merge the results in a deterministic order; None if empty."""
        read = self.read

        def reduce_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _merge_partials(map(task, read(batches)), merge)

        def combine_partials(batches: Batches) -> Iterator[pa.RecordBatch]:
            serialized = chain.from_iterable(
                batch["partial"].to_pylist() for batch in batches
            )
            return _merge_partials(map(pickle.loads, serialized), merge)

        partials_df = self.table.mapInArrow(reduce_partition, _PARTIAL_SCHEMA)
        if self.partitions is None or self.partitions > COLLECTED_PARTIALS:
            partials_df = (
                partials_df.repartition(col("source") % COLLECTED_PARTIALS)
                .sortWithinPartitions("source")
                .mapInArrow(combine_partials, _PARTIAL_SCHEMA)
            )
        results = [
            pickle.loads(partial) for _, partial in sorted(partials_df.collect())
        ]
        return reduce(merge, results) if results else None


def _merge_partials(
    partials: Iterator[Partial], merge: Callable[[Partial, Partial], Partial]
) -> Iterator[pa.RecordBatch]:
    first = next(partials, None)
    if first is not None:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        serialized = pickle.dumps(reduce(merge, partials, first))
        yield pa.record_batch({"source": partition_id, "partial": [serialized]})


def sum_in_strips(task: Callable[[np.ndarray], Partial], matrix: np.ndarray) -> Partial:
    """Sum `task` over chunks of rows, so that its temporary arrays stay in the CPU cache."""
    return sum(map(task, np.array_split(matrix, len(matrix) // _CHUNK_ROWS + 1)))


def add_each(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    """Add two lists of partial sums element-wise."""
    return [left + right for left, right in zip(first, second, strict=True)]


@contextmanager
def cached_blocks(
    df: DataFrame, partitions: int | None = None, grouped: bool = False
) -> Iterator[MatrixBlocks]:
    """Cache a DataFrame as matrix blocks on the executors for repeated passes.

    Pass `partitions` if the input already has the desired partitioning. Lineage is preserved, so blocks on a
    lost executor are recomputed. Set `grouped` if rows are grouped by the first column, to keep each group in one block.
    """
    if partitions is None:
        partitions = df.rdd.getNumPartitions()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        if partitions < parallelism:
            df = df.repartition(parallelism)
            partitions = parallelism
    blocks_df = df.mapInArrow(
        lambda batches: _pack_blocks(batches, grouped), "rows bigint, values binary"
    ).persist()
    try:
        yield MatrixBlocks(blocks_df, partitions, _unpack_blocks)
    finally:
        blocks_df.unpersist()
