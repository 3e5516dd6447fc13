"""Split large CSV files with multiline quoted fields into smaller files that can be parsed in parallel.

Spark parses a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is
inside quotes. This module still reads the lines in parallel splits, and computes each chunk's record boundaries for
both possible initial quote states. A prefix scan over the chunks then resolves the actual state. Complete records
stay in their partition; only the one record at each chunk boundary is reassembled with a shuffle.
"""

import logging
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from fitwright.sources.scratch import checkpoint, new_scratch_path

# Broadcast join threshold for the chunks that start inside quotes, at 8 bytes per chunk.
BROADCAST_CHUNKS = 2**20

# Match complete fields followed by an unterminated quoted field. A quote only opens at the start of a field.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
# `outside` and `inside` hold the first and last record end offsets for each initial quote state, or [0, 0] if none.
_CHUNK_SCHEMA = "file bigint, part bigint, number bigint, text binary, outside array<bigint>, inside array<bigint>"
_ROWS_PER_PARTITION = 2**33

log = logging.getLogger(__name__)


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Return whether a CSV line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES_PATTERN)).otherwise(
        starts_in_quotes
    )


def split_csv_files(spark: SparkSession, path: str) -> str:
    """Split the input into small CSV files, each with the header, and return their new directory.

    Records are preserved byte for byte, even across lines and input splits. An unterminated quote is closed at
    the end of its file. All files must share the same single-line header and must not be in `name=value`
    partition directories. Otherwise splitting would change the data, so `path` is returned unchanged.
    """
    lines = spark.read.text(path, lineSep="\n")
    if lines.columns == ["value"]:
        chunks = _resolve_record_boundaries(_read_chunks(lines))
        boundary_records = checkpoint(_get_boundary_records(chunks))
        if header := _get_common_header(boundary_records):
            interior_sql = "substr(text, first_end + 1, last_end - first_end)"
            interior_records = chunks.where("first_end < last_end").selectExpr(
                interior_sql
            )
            return _write_split_files(
                boundary_records.where("seam > 0")
                .select("text")
                .union(interior_records),
                header,
            )
    log.warning(
        "The files in %s have no common layout, so each of them is parsed in one task.",
        path,
    )
    return path


def _read_chunks(lines: DataFrame) -> DataFrame:
    """Return checkpointed `_CHUNK_SCHEMA` rows, each with a unique `id`. This is the only scan of the files."""
    flagged_lines = lines.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("part"),
        concat("value", lit("\n")).cast("binary").alias("text"),
        ends_in_quotes(lines.value).alias("outside"),
        ends_in_quotes(lines.value, starts_in_quotes=True).alias("inside"),
    )
    return checkpoint(
        flagged_lines.mapInArrow(_batches_to_chunks, _CHUNK_SCHEMA).withColumn(
            "id", monotonically_increasing_id()
        )
    )


def _batches_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the lines of each Arrow batch into one chunk per file split."""
    chunk_numbers = count()
    for batch in filter(len, batches):
        files, parts, outside, inside = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("file", "part", "outside", "inside")
        )
        texts = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
        data = texts.buffers()[2]
        split_starts = (
            np.flatnonzero((files[1:] != files[:-1]) | (parts[1:] != parts[:-1])) + 1
        )
        for start, end in pairwise([0, *split_starts, len(batch)]):
            chunk = {
                "file": files[start],
                "part": parts[start],
                "number": next(chunk_numbers),
            }
            chunk["text"] = data[offsets[start] : offsets[end]].to_pybytes()
            line_ends = offsets[start + 1 : end + 1] - offsets[start]
            for name, starts_in_quotes in (("outside", False), ("inside", True)):
                record_ends = line_ends[
                    ~_compute_quote_state(
                        outside[start:end], inside[start:end], starts_in_quotes
                    )
                ]
                chunk[name] = (
                    record_ends[[0, -1]].tolist() if len(record_ends) else [0, 0]
                )
            yield pa.RecordBatch.from_pylist([chunk])


def _compute_quote_state(
    if_outside: np.ndarray, if_inside: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line that ends in the same state for both initial states resets the state. The result is the state at the
    last reset, flipped once for each toggling line since.
    """
    toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        (if_outside == if_inside) * np.arange(1, len(toggle_parity) + 1)
    )
    return (
        np.append(starts_in_quotes, if_outside ^ toggle_parity)[last_reset]
        ^ toggle_parity
    )


def _resolve_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Add the `first_end` and `last_end` offsets for each chunk's actual initial quote state.

    Applies the prefix scan from `_compute_quote_state` to each file's chunks. The window only processes two flags
    per chunk, not the text.
    """
    file_window = Window.partitionBy("file").orderBy("part", "number")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flags = (
        f"{state}[1] < length(text) AS if_{state}" for state in ("outside", "inside")
    )
    reset_state = last(
        expr("if(if_outside = if_inside, if_outside != swapped, NULL)"),
        ignorenulls=True,
    )
    open_chunks = checkpoint(
        chunks.selectExpr("id", "file", "part", "number", *flags)
        .withColumn(
            "swapped",
            count_if(expr("if_outside AND NOT if_inside")).over(preceding_window) % 2
            == 1,
        )
        .withColumn(
            "starts_open",
            coalesce(reset_state.over(preceding_window), lit(False)) != col("swapped"),
        )
        .where("starts_open")
        .select("id", "starts_open")
    )
    joined_df = chunks.join(
        open_chunks.hint(
            "broadcast" if open_chunks.count() <= BROADCAST_CHUNKS else "merge"
        ),
        "id",
        "left",
    )
    record_ends = expr("if(starts_open, inside, outside)")
    return joined_df.withColumns(
        {"first_end": record_ends[0], "last_end": record_ends[1]}
    )


def _get_boundary_records(chunks: DataFrame) -> DataFrame:
    """Reassemble the `text` of the first record ending in each chunk, indexed by `seam` (0 is the file header)."""
    fragments = chunks.selectExpr(
        "file",
        "part",
        "number",
        "stack(2, false, substr(text, 1, first_end), true, substr(text, last_end + 1)) AS (goes_on, fragment)",
    ).where("length(fragment) > 0")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("part", "number", "goes_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_ids = fragments.drop("fragment").withColumn(
        "seam", count_if(~col("goes_on")).over(preceding_window)
    )
    concat_sql = "array_join(sort_array(collect_list((part, number, string(fragment) AS fragment))).fragment, '')"
    return (
        fragments.join(
            boundary_ids.hint("merge"), ["file", "part", "number", "goes_on"]
        )
        .groupBy("file", "seam")
        .agg(
            expr(
                f"""binary({concat_sql} || if(bool_and(goes_on), '"\\n', '')) AS text"""
            )
        )
    )


def _get_common_header(boundary_records: DataFrame) -> bytes | None:
    headers = [
        bytes(row.text)
        for row in boundary_records.where("seam = 0").select("text").distinct().take(2)
    ]
    is_common = (
        len(headers) == 1 and headers[0].strip() and len(headers[0].splitlines()) == 1
    )
    return headers[0] if is_common else None


def _write_split_files(records: DataFrame, header: bytes) -> str:
    """Write one file per partition, prepending the header to its first row, and return the directory.

    Each row's trailing newline is stripped because the text writer adds it back.
    """
    is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    text = concat(
        when(is_first_row, header).otherwise(b""),
        expr("substr(text, 1, length(text) - 1)"),
    )
    output_dir = new_scratch_path(records.sparkSession, "csv-pieces")
    records.select(text.cast("string")).write.option("maxRecordsPerFile", 0).text(
        output_dir
    )
    return output_dir
