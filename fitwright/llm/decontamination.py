"""Detect benchmark questions and answers in training documents.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and a word is a run of letters,
digits and non-ASCII characters, so matching ignores whitespace and punctuation. All item windows (word n-grams)
are compiled into one Aho-Corasick automaton. Each document is scanned once within its partition, and matched
words are mapped back to offsets in the original text. Documents are never shuffled.

The benchmark's size is checked before it is broadcast. If it is too large for a single automaton, it is
hash-partitioned into blocks with one scan each, and the last scan merges in the matches from the earlier ones.
"""

import math
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    translate,
)

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import lengths_to_segment_ids, find_run_offsets, to_list_array
from fitwright.llm.batches import add_columns
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.window_automaton import Matches, WindowAutomaton
from fitwright.llm.words import TokenizedTexts

# Matches one word character, assuming A-Z has already been lower-cased.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Block size limits that keep the automaton at about 200 MB per task.
WINDOW_WORDS_PER_BLOCK = 1_300_000
BYTES_PER_BLOCK = 32 * 2**20

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_EMPTY_MATCHES_SQL = f"cast(struct(array(), array()) AS struct<item_ids: array<string>, spans: {_SPANS_TYPE}>)"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `n_words`, `n_hit` (words inside a matched window), the matched `item_ids` and `spans` to each document.

    A window is `window_words` consecutive words from one of the `item_columns`, such as a question and its
    answer. A shorter text forms a single window, and a text with no words forms none. `item_ids` are distinct and
    sorted as strings. A span is a maximal run of matched words: `start` and `end` are zero-based, end-exclusive
    character offsets into the original text, and `first_word` is a zero-based word index.

    Texts are scanned in full regardless of length. Null or empty texts have no words and no matches. The result
    depends only on the text, so duplicate rows get the same result and nulls in other columns pass through. All
    items that share a window are reported, duplicate items count once, and an item with a null id still matches
    but is not listed. An empty benchmark matches nothing, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    windows = LookupTable.of(
        _windows(benchmark, window_words, item_id_column, item_columns)
    )
    size_in_blocks = max(
        windows.table.count() * window_words / WINDOW_WORDS_PER_BLOCK,
        windows.size / BYTES_PER_BLOCK,
    )
    n_blocks = max(math.ceil(size_in_blocks), 1)
    *earlier_blocks, last_block = (
        windows.table.where(f"pmod(xxhash64(*), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )

    text = as_column(text_column)
    prior_matches = expr(_EMPTY_MATCHES_SQL)
    if earlier_blocks:
        # Reuse output column names for the digest and prior matches so they cannot collide with other columns.
        match_lookup = _find_matches_by_digest(
            docs.select(text.alias("text")), earlier_blocks
        ).named("item_ids", "spans")
        docs = match_lookup.join(
            docs.drop("spans").withColumn("item_ids", sha2(text, 256)),
            "item_ids",
            "left",
        )
        prior_matches = coalesce("spans", prior_matches)
    return add_columns(
        docs,
        [text, prior_matches],
        _WindowScanner(last_block).scan,
        _CONTAMINATION_SCHEMA,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **settings
) -> DataFrame:
    """Return the rows, with all columns, for which `find_contamination` finds no match using these settings."""
    # Alias the extra copy of the text to an output column so it is not sent back from the Python worker.
    packed_df = docs.select(
        struct("*").alias("row"), as_column(text_column).alias("n_words")
    )
    return (
        find_contamination(packed_df, benchmark, text_column="n_words", **settings)
        .where("n_hit = 0")
        .select("row.*")
    )


def _windows(
    benchmark: DataFrame, window_words: int, id_column: str, text_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct (`window`, `item_id`) pairs, with each window's words joined by spaces."""
    texts = explode(array(*(as_column(name).cast("string") for name in text_columns)))
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        benchmark.select(
            as_column(id_column).cast("string").alias("item_id"), texts.alias("text")
        )
        .select(
            "item_id",
            regexp_extract_all(lowercased, lit(f"{WORD_CHARACTER}+"), 0).alias("words"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS first",
        )
        .selectExpr(
            f"array_join(slice(words, first, {window_words}), ' ') AS window", "item_id"
        )
        .where("window != ''")
        .distinct()
    )


def _find_matches_by_digest(
    texts: DataFrame, blocks: Sequence[DataFrame]
) -> LookupTable:
    """Return the item ids and spans these blocks match, keyed by text digest. Unmatched texts are omitted."""
    # As in `drop_contaminated`, alias the text to an output column so it is not sent back.
    hashed_df = texts.selectExpr("sha2(text, 256) AS digest", "text AS n_words")
    all_hits_df = None
    for block in blocks:
        scanned_df = add_columns(
            hashed_df,
            [col("n_words"), expr(_EMPTY_MATCHES_SQL)],
            _WindowScanner(block).scan,
            _CONTAMINATION_SCHEMA,
        )
        hits_df = materialize(
            scanned_df.where("n_hit > 0")
            .select("digest", "item_ids", "spans")
            .distinct()
        )
        all_hits_df = hits_df if all_hits_df is None else all_hits_df.union(hits_df)
    merge_sql = "struct(flatten(collect_list(item_ids)) AS item_ids, flatten(collect_list(spans)) AS spans) AS findings"
    return LookupTable.of(all_hits_df.groupBy("digest").agg(expr(merge_sql)))


class _WindowScanner:
    """Scans texts against a broadcast block of windows.

    The automaton is many times larger than the windows, so each task builds it locally.
    """

    def __init__(self, block: DataFrame):
        windows = (
            block.groupBy("window").agg(sort_array(collect_set("item_id"))).toArrow()
        )
        self._windows = block.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in windows.columns]
        )

    @cached_property
    def _automaton(self) -> WindowAutomaton:
        return WindowAutomaton(TokenizedTexts.of(self._windows.value[0]))

    @cached_property
    def _item_sets(self) -> tuple[list[tuple[str, ...]], np.ndarray]:
        """The distinct item id sets and each window's set index. Windows from a shared preamble reuse one set."""
        set_to_index: dict[tuple[str, ...], int] = {}
        set_indices = [
            set_to_index.setdefault(tuple(item_ids), len(set_to_index))
            for item_ids in self._windows.value[1].to_pylist()
        ]
        return list(set_to_index), np.array(set_indices, int)

    def scan(self, texts: pa.Array, prior_matches: pa.Array) -> tuple:
        """Compute the output columns for a batch of texts, merging in `prior_matches` from other blocks."""
        words = TokenizedTexts.made_of(WORD_CHARACTER, pc.ascii_lower(texts))
        matches, (prior_item_ids, prior_spans) = (
            self._automaton.scan(words),
            prior_matches.flatten(),
        )

        *_, prior_starts, prior_lengths = (
            field.to_numpy() for field in prior_spans.flatten().flatten()
        )
        prior_starts = (
            prior_starts
            + words.bounds[
                lengths_to_segment_ids(
                    prior_spans.value_lengths().fill_null(0).to_numpy()
                )
            ]
        )
        n_hit, spans = _merge_spans(
            words,
            np.append(matches.first, prior_starts),
            np.append(matches.length, prior_lengths),
        )
        return words.counts, n_hit, self._items(matches, prior_item_ids), spans

    def _items(self, matches: Matches, prior_item_ids: pa.Array) -> list[list[str]]:
        (item_sets, set_indices), ids_per_text = self._item_sets, [
            set(ids or ()) for ids in prior_item_ids.to_pylist()
        ]
        for start, end in pairwise(find_run_offsets(matches.text)):
            ids_per_text[matches.text[start]].update(
                *(
                    item_sets[i]
                    for i in np.unique(set_indices[matches.pattern[start:end]])
                )
            )
        return list(map(sorted, ids_per_text))


def _merge_spans(
    words: TokenizedTexts, word_starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent word ranges within each text, returning its matched word count and spans."""
    order = np.argsort(word_starts)
    word_starts, max_ends = word_starts[order], np.maximum.accumulate(
        (word_starts + lengths)[order]
    )
    text_ids = np.searchsorted(words.bounds, word_starts, "right") - 1
    run_offsets = find_run_offsets(
        text_ids, np.cumsum(word_starts > np.roll(max_ends, 1))
    )
    text_ids = text_ids[run_offsets[:-1]]
    word_starts = word_starts[run_offsets[:-1]]
    word_ends = max_ends[run_offsets[1:] - 1]

    # Normalisation preserves byte offsets, so subtracting UTF-8 continuation bytes gives character offsets.
    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            words.text_bounds[text_ids],
            words.starts[word_starts],
            words.ends[word_ends - 1],
        ]
    )
    text_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = np.stack(
        [
            char_starts - text_starts,
            char_ends - text_starts,
            word_starts - words.bounds[text_ids],
            word_ends - word_starts,
        ]
    )
    spans = pa.StructArray.from_arrays(
        fields.astype(np.int32), ["start", "end", "first_word", "n_words"]
    )
    n_hit = np.bincount(text_ids, word_ends - word_starts, len(words.counts)).astype(
        np.int64
    )
    return n_hit, to_list_array(
        spans, np.bincount(text_ids, minlength=len(words.counts))
    )
