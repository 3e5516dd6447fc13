"""Apply a function to a DataFrame in Arrow batches of a few megabytes.

Text processing needs many times its input size in memory, so Spark's batches are split or coalesced to
about `BATCH_BYTES`, regardless of the session configuration. A single oversized row is never split.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fitwright.llm.arrays import find_run_offsets

BATCH_BYTES = 4 * 2**20

Batches = Iterable[pa.RecordBatch]
# One Arrow array, NumPy array or list per column.
Columns = Sequence[Any]
BatchFunction = Callable[..., Columns]


def map_partitions(
    df: DataFrame,
    task: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `task` to each partition's iterator of batches. It may yield any number of output batches."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(_coalesce_batches(batches)):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # An idle worker would otherwise retain the peak memory allocated by any of its tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, task: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply `task` to each batch, passing one Arrow array per column."""
    return map_partitions(
        df, lambda batches: (task(*batch.columns) for batch in batches), schema
    )


def map_groups(
    df: DataFrame, task: BatchFunction, schema: str, num_partitions: int | None = None
) -> DataFrame:
    """Like `map_batches`, but rows with the same integer key in the first column are contiguous in one batch.

    Callers must bound the group size. Set `num_partitions` when small groups are expensive to
    process, since Spark would otherwise coalesce partitions by data size.
    """
    key = df.columns[0]
    partitioned_df = (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    ).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df,
        lambda batches: (
            task(*batch.columns) for batch in _align_batches_to_groups(batches)
        ),
        schema,
    )


def add_columns(
    df: DataFrame, inputs: Sequence[Column], task: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns that `task` computes from `inputs`, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    retained = [
        (i, field)
        for i, field in enumerate(df.schema)
        if field.name.lower() not in added_schema.names
    ]
    # Use positional aliases, because the caller's column names may be duplicated or contain dots.
    aliases = [f"c{i}" for i in range(len(df.columns) + len(inputs))]
    input_df = (
        df.select("*", *inputs)
        .toDF(*aliases)
        .select(*(aliases[i] for i, _ in retained), *aliases[-len(inputs) :])
    )
    passthrough_fields = [
        StructField(aliases[i], field.dataType) for i, field in retained
    ]
    n_retained = len(retained)
    result_df = map_batches(
        input_df,
        lambda *columns: [*columns[:n_retained], *task(*columns[n_retained:])],
        StructType(passthrough_fields + added_schema.fields),
    )
    return result_df.toDF(*(field.name for _, field in retained), *added_schema.names)


def _split_oversized_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Recursively halve an oversized batch. Spark only flushes after exceeding its limit, so allow a small excess."""
    midpoint = len(batch) // 2
    if not midpoint or 2 * batch.nbytes <= 3 * BATCH_BYTES:
        return [batch]
    return _split_oversized_batch(batch[:midpoint]) + _split_oversized_batch(
        batch[midpoint:]
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Resize batches to about `BATCH_BYTES`. Spark also caps rows per batch, so narrow rows arrive in tiny batches."""
    buffer, buffered_bytes = [], 0
    for batch in chain.from_iterable(map(_split_oversized_batch, filter(len, batches))):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if 2 * buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _align_batches_to_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch.column(0).to_numpy())[-2]
        if (
            last_group_start
            or buffer
            and buffer[-1].column(0)[-1] != batch.column(0)[0]
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
