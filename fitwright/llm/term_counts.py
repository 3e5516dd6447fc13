"""Exact counts of each language's frequent terms by source, computed in one pass over the texts.

Most terms are rare, and a Spark row for each would cost far more than the counting itself. Each task therefore
pre-aggregates its counts and hash-partitions them by term into shards, as one compressed block per shard. However
frequent a term is, it appears once per source in a block. Each shard merges its blocks incrementally, and only
terms that meet the document frequency threshold become rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitwright.llm.arrays import lengths_to_segment_ids, find_run_offsets
from fitwright.llm.batches import Batches, Columns, map_partitions
from fitwright.llm.words import TokenizedTexts

# Terms are runs of ASCII letters and non-ASCII characters.
TERM_CHARACTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
CELLS_AT_ONCE = 2**20

_KEY_COLUMNS = ["lang", "source", "term"]
_TERM_COUNTS_SCHEMA = "lang string, source string, term string, count bigint, lang_count bigint, is_first boolean"


def count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count the terms that occur in at least `min_documents` texts of their language.

    `texts` has non-null `lang`, `source` and `text` columns. Returns each `term` with A-Z lowercased, its `count`
    per source and its `lang_count`. `is_first` is true for exactly one row per language and term. Every source of
    a language also gets a row with a null term and a count of 0.
    """
    shards = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        texts.rdd.getNumPartitions(),
    )
    blocks = map_partitions(
        texts, partial(_shard_term_counts, shards), "shard bigint, cells binary"
    )
    partitioned = blocks.repartitionById(
        shards, blocks.shard.cast("int")
    ).sortWithinPartitions("shard")
    return map_partitions(
        partitioned,
        partial(_merge_and_filter_counts, min_documents),
        _TERM_COUNTS_SCHEMA,
    )


def _shard_term_counts(shards: int, batches: Batches) -> Iterator[Columns]:
    for counts in map(
        _sum_counts, _batch_tables(_count(*batch.columns) for batch in batches)
    ):
        words = TokenizedTexts.of(counts["term"].combine_chunks())
        shard_ids = np.zeros(len(counts), np.min_scalar_type(shards))
        shard_ids[words.counts > 0] = words.hashes() % np.uint64(shards)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(find_run_offsets(shard_ids[order])):
            yield [int(shard_ids[order[start]])], [
                _serialize_table(counts.take(order[start:end]))
            ]


def _count(languages: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """Compute the occurrence count and document frequency of each term per language and source in a batch."""
    _, first_rows, group_ids = np.unique(
        _factorize_pairs(languages, sources), return_index=True, return_inverse=True
    )
    words = TokenizedTexts.made_of(TERM_CHARACTER, pc.ascii_lower(texts))
    terms = words.values().dictionary_encode()
    doc_ids = lengths_to_segment_ids(words.counts)

    keys = (
        terms.indices.to_numpy().astype(np.int64) * len(first_rows) + group_ids[doc_ids]
    )
    keys, doc_ids = np.divmod(np.sort(keys * len(texts) + doc_ids), len(texts))
    offsets = find_run_offsets(keys)
    zeros = np.zeros(len(first_rows), np.int64)
    counts = np.diff(offsets)
    doc_counts = np.diff(np.searchsorted(find_run_offsets(keys, doc_ids), offsets))
    term_idx, group_idx = np.divmod(keys[offsets[:-1]], len(first_rows))

    rows = np.append(first_rows[group_idx], first_rows)
    vocabulary = terms.dictionary.cast(pa.binary()).view(pa.string())
    term_values = pa.concat_arrays(
        [vocabulary.take(term_idx), pa.nulls(len(first_rows), pa.string())]
    )
    columns = [
        languages.take(rows),
        sources.take(rows),
        term_values,
        np.append(counts, zeros),
        np.append(doc_counts, zeros),
    ]
    return pa.table(columns, names=[*_KEY_COLUMNS, "count", "docs"])


def _merge_and_filter_counts(min_documents: int, batches: Batches) -> Iterator[Columns]:
    blocks = (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["cells"])
    )
    for _, shard_blocks in groupby(blocks, itemgetter(0)):
        totals = []
        for chunk in _batch_tables(
            pa.ipc.open_stream(block.as_buffer()).read_all()
            for _, block in shard_blocks
        ):
            totals = [_sum_counts(totals + chunk)]
        languages, sources, terms, counts, doc_counts = (
            column.combine_chunks() for column in totals[0].columns
        )

        lang_term_keys = _factorize_pairs(languages, terms.fill_null(""))
        _, first_rows, group_ids = np.unique(
            lang_term_keys, return_index=True, return_inverse=True
        )
        lang_counts, lang_doc_counts = np.zeros((2, len(first_rows)), np.int64)
        np.add.at(lang_counts, group_ids, counts.to_numpy())
        np.add.at(lang_doc_counts, group_ids, doc_counts.to_numpy())
        is_term = terms.is_valid().to_numpy(zero_copy_only=False)
        output_rows = np.flatnonzero(
            ~is_term | (lang_doc_counts[group_ids] >= min_documents)
        )
        output_columns = (
            column.take(output_rows) for column in (languages, sources, terms, counts)
        )
        yield *output_columns, lang_counts[group_ids[output_rows]], is_term[
            output_rows
        ] & (first_rows[group_ids[output_rows]] == output_rows)


def _batch_tables(tables: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    chunk, num_rows = [], 0
    for table in tables:
        chunk.append(table)
        num_rows += len(table)
        if num_rows >= CELLS_AT_ONCE:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(_KEY_COLUMNS, use_threads=False)
        .aggregate([("count", "sum"), ("docs", "sum")])
    )
    return sums.select([*_KEY_COLUMNS, "count_sum", "docs_sum"]).rename_columns(
        tables[0].column_names
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _factorize_pairs(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Return an integer code per row. Two rows share a code if and only if they match in both columns."""
    first_codes, second_codes = (
        column.dictionary_encode().indices.to_numpy() for column in (first, second)
    )
    return first_codes.astype(np.int64) * len(second) + second_codes
