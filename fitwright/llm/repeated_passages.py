"""Substring deduplication by relative Lempel-Ziv parsing, with all earlier documents as the reference.

A window is a sequence of `min_words` words. Its anchor is its minimizer, the smallest hash of the short
n-grams it contains, so equal windows have equal anchors. Consecutive windows with the same anchor form a
reference block. Every block in the corpus is indexed, at about one row per twenty words.

The index identifies the earlier blocks that could give a document a long factor. A duplicate block needs
only its first occurrence. Distinct blocks that share an anchor are also indexed by window, with each window
pointing to the first block that contains it. A passage found in a third of all documents therefore costs
one reference per document rather than one per pair of documents. The text of the candidate blocks is joined
to the document, which is then parsed against it. Hashes are used only to select candidates: words are
removed only after an exact comparison.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    when,
)

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sliding_reduce,
    to_list_array,
)
from fitwright.llm.batches import add_columns, map_batches
from fitwright.llm.lempel_ziv import Factor, LempelZivParser
from fitwright.llm.stored import LookupTable, join_large, materialize
from fitwright.llm.words import TokenizedTexts, hash_ngrams

_PARSED_SCHEMA = """
    kept_text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>,
    factors array<struct<start: int, length: int, source_id: bigint, source_byte: int>>"""


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also appears in a document with a smaller id.

    Adds `kept_text`, the remaining text with its whitespace preserved; `n_words` and `n_removed`; the
    removed `spans` as zero-based, half-open word ranges; and the `factors` that make up those spans,
    each with the document id and byte offset of an earlier occurrence.

    Repeats within a single document are kept. Null text stays null and has zero words, and long texts are
    never truncated. Rows with a null id are neither deduplicated nor used as references. Duplicate rows are
    not matched against each other and get identical results. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = docs.select(
        as_column(id_column).cast("bigint").alias("id"),
        as_column(text_column).alias("text"),
    ).dropna()
    # Reuse an output column name for the references, so they cannot collide with other columns or leak into the result.
    references = _fetch_reference_blocks(
        _find_candidate_blocks(texts, min_words), texts
    ).toDF(id_column, "factors")
    joined_df = join_large(
        docs.drop("factors"), references, id_column, "left", hot_keys=False
    )
    return add_columns(
        joined_df,
        [as_column(text_column), col("factors")],
        partial(_parse_against_references, min_words),
        _PARSED_SCHEMA,
    )


@dataclass(frozen=True)
class _HashedWindows:
    """The row index, anchor, hash and byte range (relative to its text) of every window in a batch."""

    rows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> Self:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        ngram_size = max(length // 4, 1)
        window_counts = np.maximum(words.counts - length + 1, 0)
        rows = lengths_to_segment_ids(window_counts)
        first_words = concat_ranges(words.bounds[:-1], window_counts)
        anchors = sliding_reduce(
            hash_ngrams(hashes, ngram_size), length - ngram_size + 1, np.minimum
        )[first_words].view(np.int64)
        keys = hash_ngrams(hashes, length)[first_words].view(np.int64)
        text_offsets = words.text_bounds[rows]
        return cls(
            rows,
            anchors,
            keys,
            words.starts[first_words] - text_offsets,
            words.ends[first_words + length - 1] - text_offsets,
        )

    def places(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Pack the byte range from window `first` to window `last` into an int64 as `start << 32 | end`."""
        return self.starts[first] << 32 | self.ends[last]


def _index_blocks(length: int, ids: pa.Array, texts: pa.Array) -> tuple:
    """Return each document's id with the anchor, hash and packed byte range of each of its blocks."""
    windows = _HashedWindows.of(texts, length)
    block_offsets = find_run_offsets(windows.rows, windows.anchors)
    first = block_offsets[:-1]
    last = block_offsets[1:] - 1
    counts = np.bincount(windows.rows[first], minlength=len(ids))
    columns = (
        windows.anchors[first],
        np.add.reduceat(windows.keys, first),
        windows.places(first, last),
    )
    return ids, *(to_list_array(column, counts) for column in columns)


def _index_windows(
    length: int, ids: pa.Array, texts: pa.Array, anchors: pa.Array
) -> tuple:
    """Return each document's id with the hash and packed byte range of each window matching one of its `anchors`."""
    windows = _HashedWindows.of(texts, length)
    flat_anchors, counts = from_lists(anchors)
    block_offsets = find_run_offsets(windows.rows, windows.anchors)
    block_mask = np.isin(
        (windows.anchors + windows.rows)[block_offsets[:-1]],
        flat_anchors + lengths_to_segment_ids(counts),
    )
    selected = np.flatnonzero(np.repeat(block_mask, np.diff(block_offsets)))
    counts = np.bincount(windows.rows[selected], minlength=len(ids))
    return (
        ids,
        to_list_array(windows.keys[selected], counts),
        to_list_array(windows.places(selected, selected), counts),
    )


def _find_candidate_blocks(texts: DataFrame, length: int) -> DataFrame:
    """For each `id`, find byte ranges in earlier documents that together cover all of its repeated windows."""
    schema = "id bigint, anchor array<bigint>, key array<bigint>, place array<bigint>"
    blocks = materialize(map_batches(texts, partial(_index_blocks, length), schema))
    blocks = blocks.selectExpr("id", "inline(arrays_zip(anchor, key, place))")
    anchor_stats = blocks.groupBy("anchor").agg(
        count("*").alias("blocks"), expr("min(key) < max(key) AS varied")
    )
    shared_anchor_blocks = materialize(
        join_large(blocks, anchor_stats.where("blocks > 1").drop("blocks"), "anchor")
    )
    blocks_with_source = materialize(
        _add_first_occurrence(shared_anchor_blocks, "left")
    )

    first_seen_blocks = blocks_with_source.where(
        "varied AND (source IS NULL OR source = id)"
    )
    anchor_lookup = LookupTable.of(
        first_seen_blocks.groupBy("id").agg(collect_set("anchor").alias("anchors"))
    )
    schema = "id bigint, key array<bigint>, place array<bigint>"
    windows = materialize(
        map_batches(
            anchor_lookup.join(texts, "id", hot_keys=False),
            partial(_index_windows, length),
            schema,
        )
    )
    windows = windows.selectExpr("id", "inline(arrays_zip(key, place))")

    columns = ["id", "source", "source_place"]
    return (
        blocks_with_source.select(columns)
        .union(_add_first_occurrence(windows, "inner").select(columns))
        .where("source < id")
    )


def _add_first_occurrence(index_df: DataFrame, how: str) -> DataFrame:
    """Add the earliest document id and its byte range to rows whose key occurs in more than one document."""
    source_aggs = F.min("id").alias("source"), min_by("place", "id").alias(
        "source_place"
    )
    first_occurrences = index_df.groupBy("key").agg(
        *source_aggs, F.max("id").alias("last")
    )
    return join_large(
        index_df, first_occurrences.where("source < last").drop("last"), "key", how
    )


def _fetch_reference_blocks(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Merge each document's overlapping candidate ranges and collect their bytes from the source documents."""
    window_spec = Window.partitionBy("id", "source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_ranges = materialize(
        candidates_df.selectExpr(
            "id",
            "source",
            "int(source_place >> 32) AS start",
            "int(source_place & 4294967295) AS end",
        )
        .withColumn(
            "opening",
            when(coalesce(col("start") > prev_max_end, lit(True)), col("start")),
        )
        .withColumn(
            "opening",
            F.max("opening").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("id", "source", col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    source_lookup = LookupTable.of(merged_ranges.select("source").distinct())
    source_texts = source_lookup.join(
        texts.toDF("source", "text"), "source", "semi", hot_keys=False
    )
    block_expr = "struct(source, start, substring(binary(text), start + 1, end - start) AS bytes)"
    blocks = join_large(merged_ranges, source_texts, "source").selectExpr(
        "id", f"{block_expr} AS block"
    )
    return blocks.groupBy("id").agg(sort_array(collect_list("block")))


def _parse_against_references(
    length: int, texts: pa.Array, references: pa.Array
) -> tuple:
    """Parse each text against its reference blocks, which are appended to the batch and tokenised with it."""
    source_ids, source_starts, blocks = references.flatten().flatten()
    words = TokenizedTexts.of(pa.concat_arrays([texts.cast(blocks.type), blocks]))
    parser = LempelZivParser(words.codes(), length)
    block_counts = references.value_lengths().fill_null(0).to_numpy()
    block_offsets = len(texts) + lengths_to_offsets(block_counts)

    def to_factor_struct(factor: Factor, word_offset: int) -> tuple[int, int, int, int]:
        block = np.searchsorted(words.bounds, factor.source, "right") - 1
        source_byte = (
            source_starts[block - len(texts)].as_py()
            + words.starts[factor.source]
            - words.text_bounds[block]
        )
        return (
            factor.start - word_offset,
            factor.length,
            source_ids[block - len(texts)].as_py(),
            source_byte,
        )

    kept_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in kept_texts]
    factors = [[] for _ in kept_texts]
    for row in np.flatnonzero(block_counts):
        word_offset, end = words.bounds[row : row + 2]
        if matches := list(
            parser.factors(
                word_offset,
                end,
                words.bounds[block_offsets[row] : block_offsets[row + 1] + 1],
            )
        ):
            factors[row] = [to_factor_struct(factor, word_offset) for factor in matches]
            spans[row] = _factors_to_spans(matches, word_offset)
            kept_texts[row] = _remove_spans(
                kept_texts[row],
                words.starts[word_offset:end] - words.text_bounds[row],
                spans[row],
            )
    removed_counts = [sum(end - start for start, end in row) for row in spans]
    return (
        pa.array(kept_texts, pa.binary()).view(pa.string()),
        words.counts[: len(texts)],
        removed_counts,
        spans,
        factors,
    )


def _factors_to_spans(factors: list[Factor], word_offset: int) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping factors into word spans relative to `word_offset`."""
    spans: list[tuple[int, int]] = []
    for factor in factors:
        start = factor.start - word_offset
        end = factor.start - word_offset + factor.length
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the words in `spans` from the text, along with their trailing whitespace."""
    boundaries = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
