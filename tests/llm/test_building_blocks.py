import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.batches import add_columns, map_groups
from fitwright.llm.components import connected_components
from fitwright.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    normalize_whitespace,
    word_count,
)
from fitwright.sources.tables import small_table
from tests.helpers import physical_plan, rows
from tests.llm.plain import EDGE_CASE_TEXTS, components, documents, words_of

TEXTS = st.lists(
    st.none() | st.text("aaab\x00é漢 \n", max_size=60), min_size=2, max_size=8
)
NUMBERS = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_word_and_ngram_hashes_match_iff_values_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()).slice(1))
    words = [word for text in texts[1:] for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    assert [
        bytes(tokenized.data[start:end]).decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == words
    assert (
        len(set(zip(words, tokenized.codes(), strict=True)))
        == len(set(words))
        == len(set(tokenized.codes()))
    )
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    hashes = hash_ngrams(tokenized.hashes(), ngram_size)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_word_expressions_match_regex_tokenizer(spark):
    result_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count(col("text")), normalize_whitespace(col("text"))
    )
    expected = [
        (doc_id, len(words), " ".join(words))
        for doc_id, words in enumerate(map(words_of, EDGE_CASE_TEXTS))
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS, max_size=6), max_size=5))
def test_pack_unpack_round_trip(sequences):
    for encode, decode, lists in (pack, unpack, sequences), (
        pack_ascending,
        unpack_ascending,
        [sorted(s) for s in sequences if s],
    ):
        values, offsets = np.array(sum(lists, []), np.int64), lengths_to_offsets(
            list(map(len, lists))
        )
        assert [array.tolist() for array in decode(encode(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_map_groups_does_not_split_groups_across_batches(spark, as_if_large):
    keys = [0] * 3000 + [i // 7 for i in range(4000)] + [10**6] * 512
    df = small_table(spark, zip(keys), "key bigint")
    sizes_df = map_groups(
        df,
        lambda batch: np.unique(batch, return_counts=True),
        "key bigint, size bigint",
    )
    assert rows(sizes_df) == sorted(Counter(keys).items())


def test_add_columns_replaces_existing_columns_and_preserves_unusual_names(spark):
    df = spark.sql(
        "SELECT 'ab' AS text, 1 AS `a.b`, 2 AS twice, 3 AS twice, 'old' AS SIZE, map('k', 4) AS c0"
    )
    result_df = add_columns(
        df,
        [col("text")],
        lambda texts: [[len(text.as_py()) for text in texts]],
        "size int",
    )
    assert result_df.columns == ["text", "a.b", "twice", "twice", "c0", "size"]
    assert tuple(result_df.first()) == ("ab", 1, 2, 3, {"k": 4}, 2)


def test_lookup_table_over_threshold_is_not_broadcast(spark, as_if_large):
    joined_df = LookupTable.of(spark.range(5)).join(
        spark.range(300).selectExpr("id % 2 AS id"), "id"
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert joined_df.count() == 300


def test_size_estimates_do_not_compound_across_iterative_joins(spark, capsys):
    df, size_estimates = spark.range(3), []
    for _ in range(3):
        df = materialize(df.join(df, "id"))
        df.explain("cost")
        size_estimates.append(
            re.search("sizeInBytes=[^)]*", capsys.readouterr().out)[0]
        )
    assert len(set(size_estimates)) == 1 and df.count() == 3


def test_connected_components_on_long_path_stars_and_random_edges(spark, as_if_large):
    rng = random.Random(1)
    path = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((1000, n) for n in range(1001, 1400)),
        *((n, 2400) for n in range(2000, 2400)),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ] + [(5000, 5000)] * 2
    expected = components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        small_table(spark, edges, "a bigint, b bigint").repartition(5)
    )
    assert rows(result.table) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
