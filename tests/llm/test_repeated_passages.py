import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.lempel_ziv import LempelZivParser
from fitwright.llm.repeated_passages import remove_repeated_passages
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_words, words_of

SEQUENCES = st.lists(st.integers(0, 1), max_size=30)


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def covered_positions(words, length, seen_windows):
    return {
        start + offset
        for start, window in enumerate(sliding_windows(words, length))
        if window in seen_windows
        for offset in range(length)
    }


def assert_equals_brute_force(spark, texts, length):
    actual = sorted(remove_repeated_passages(documents(spark, texts), length).collect())
    seen_windows = set()
    for row, words in zip(actual, map(words_of, texts), strict=True):
        removed = covered_positions(words, length, seen_windows)
        seen_windows.update(sliding_windows(words, length))
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert [i for span in row.spans for i in range(*span)] == sorted(removed)
        assert removed or row.kept_text == row.text
        for start, size, source_id, byte_offset in row.factors:
            assert source_id < row.doc_id and size >= length
            assert (
                words_of(texts[source_id].encode()[byte_offset:].decode())[:size]
                == words[start : start + size]
            )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.lists(SEQUENCES, max_size=4), st.integers(1, 6), st.booleans())
def test_factors_are_longest_matches_and_cover_all_repeated_windows(
    text, blocks, length, all_hashes_collide
):
    codes = np.array(sum(blocks, text), np.int32)
    parser = LempelZivParser(codes, length)
    parser.keys *= np.uint64(not all_hashes_collide)
    factors = list(
        parser.factors(
            0, len(text), len(text) + lengths_to_offsets(list(map(len, blocks)))
        )
    )
    seen_windows = {
        window for block in blocks for window in sliding_windows(block, length)
    }
    assert {
        i for start, size, _ in factors for i in range(start, start + size)
    } == covered_positions(text, length, seen_windows)
    for start, size, source_start in factors:
        assert (
            codes[source_start : source_start + size].tolist()
            == text[start : start + size]
        )
        assert all(
            tuple(text[start : start + size + 1])
            not in sliding_windows(block, size + 1)
            for block in blocks
        )


def test_fifty_word_passage_edge_cases_match_brute_force(spark):
    rng = random.Random(7)
    passage = generate_words(rng, 130)
    long_doc = generate_words(rng, 40_000)
    word_lists = [
        passage[:70],
        passage[30:],
        passage,
        passage[:49],
        passage[80:],
        long_doc,
        long_doc[-50:],
        long_doc[5:] + passage,
    ]
    word_lists += [
        ["é"] * 49,
        ["é"] * 60,
        ["é"] * 5000,
        ["a", "b"] * 80,
        ["b", "a"] * 25,
        generate_words(rng, 60) * 3,
    ]
    for _ in range(60):
        start = rng.randrange(70)
        word_lists.append(
            generate_words(rng, 20, 2)
            + passage[start : start + rng.randrange(44, 60)]
            + ["漢", "字"]
        )
    texts = [
        "".join(rng.choice([" ", " ", "\n", "\t "]) + word for word in words)
        for words in word_lists
    ]
    assert_equals_brute_force(spark, texts + EDGE_CASE_TEXTS, 50)


@pytest.mark.parametrize("length", [1, 12])
def test_two_word_vocabulary_matches_brute_force(spark, as_if_large, length):
    rng = random.Random(8)
    texts = [" ".join(generate_words(rng, rng.randrange(60), 2)) for _ in range(80)]
    assert_equals_brute_force(spark, texts + texts[:10] + EDGE_CASE_TEXTS, length)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    records = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c x y z"),
        (6, "p\n\na b c q  x y z"),
        (7, None),
    ]
    docs_df = small_table(spark, records, "doc_id int, text string")
    colliding_df = docs_df.selectExpr(
        "*", "'s' AS source", "1 AS factors", "'old' AS n_removed", "int(NULL) AS id"
    )
    result_df = remove_repeated_passages(colliding_df, 3).select(
        "doc_id", "kept_text", "n_removed", "source", "id"
    )
    expected = [
        (None, "a b c x y z", 0),
        (5, "a b c", 0),
        (5, "a b c", 0),
        (6, "p\n\nq  x y z", 3),
        (7, None, 0),
    ]
    assert rows(result_df) == [(*row, "s", None) for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
