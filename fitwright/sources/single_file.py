"""Write a DataFrame of text lines to a single file without coalescing to one partition."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.files import resolve_hadoop_path
from fitwright.sources.scratch import new_scratch_path

# Maximum bytes copied per task, regardless of part file size or core count.
TASK_BYTES = 64 * 2**20

_COPY_BUFFER_BYTES = 2**20


def write_single_file(lines: DataFrame, path: str, header: str) -> None:
    """Write a header line and a single-column DataFrame to a new UTF-8 file.

    Each partition is first written as a part file. On a mounted file system, tasks then copy the parts to their
    offsets in the target file in parallel. Other file systems allow only one writer per file, so the parts are
    streamed into it sequentially.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "file-parts")
    (staging_fs, staging_path), (target_fs, target_path) = resolve_hadoop_path(
        spark, staging_dir
    ), resolve_hadoop_path(spark, path)
    is_mounted = (
        staging_fs.getUri().getScheme() == target_fs.getUri().getScheme() == "file"
    )
    lines.write.text(staging_dir, compression="none")
    try:
        parts = list(staging_fs.globStatus(staging_path.suffix("/part-*")))
        header_line = f"{header}\n".encode()
        # Use the raw file system for local files, since Hadoop's checksum file would cover only the header.
        stream = (target_fs.getRawFileSystem() if is_mounted else target_fs).create(
            target_path, False
        )
        try:
            stream.write(header_line)
            for part in () if is_mounted else parts:
                source = staging_fs.open(part.getPath())
                try:
                    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        source, stream, _COPY_BUFFER_BYTES
                    )
                finally:
                    source.close()
        finally:
            stream.close()
        if is_mounted:
            sizes = {part.getPath().toUri().getPath(): part.getLen() for part in parts}
            _copy_parts(
                spark,
                sizes,
                target_fs.makeQualified(target_path).toUri().getPath(),
                len(header_line),
            )
    finally:
        staging_fs.delete(staging_path, True)


def _copy_parts(
    spark: SparkSession, sizes: dict[str, int], path: str, header_bytes: int
) -> None:
    """Copy the part files into the target file after its header, using one task per `TASK_BYTES` of each part."""
    part_starts = accumulate(sizes.values(), initial=header_bytes)
    ranges = [
        (part, offset, min(TASK_BYTES, size - offset), start + offset)
        for (part, size), start in zip(sizes.items(), part_starts)
        for offset in range(0, size, TASK_BYTES)
    ]
    range_ids = spark.range(len(ranges), numPartitions=max(len(ranges), 1))
    range_ids.mapInArrow(
        partial(_copy_ranges, path, ranges), range_ids.schema
    ).collect()


def _copy_ranges(
    path: str,
    ranges: list[tuple[str, int, int, int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Copy byte ranges into the target file. Idempotent: a retried task writes the same bytes at the same offsets."""
    for batch in batches:
        for range_id in batch["id"].to_pylist():
            part, source_offset, length, target_offset = ranges[range_id]
            with open(part, "rb") as source, open(path, "r+b") as target:
                source.seek(source_offset)
                target.seek(target_offset)
                for remaining in range(length, 0, -_COPY_BUFFER_BYTES):
                    target.write(source.read(min(remaining, _COPY_BUFFER_BYTES)))
        yield batch
