"""Test benchmark contamination detection against a brute-force n-gram search. All benchmark items are synthetic."""

import random
import re
from itertools import groupby

import pytest

from fitwright.llm import decontamination
from fitwright.llm.decontamination import drop_contaminated, find_contamination
from fitwright.sources.tables import small_table
from tests.helpers import physical_plan, rows
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_words

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(text, items, window_size):
    def tokenize(value):
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (value or "").encode().lower().decode(),
            )
        )

    tokens, hit_positions, matched_ids = tokenize(text), set(), set()
    words = [token[0] for token in tokens]
    for item_id, item_text in items:
        item_words = [token[0] for token in tokenize(item_text)]
        for window in (
            item_words[start : start + window_size]
            for start in range(max(len(item_words) - window_size + 1, bool(item_words)))
        ):
            for start in (i for i, word in enumerate(words) if word == window[0]):
                if words[start : start + len(window)] == window:
                    hit_positions |= set(range(start, start + len(window)))
                    matched_ids |= {str(item_id)} - {"None"}
    runs = (
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    )
    spans = [
        (tokens[run[0]].start(), tokens[run[-1]].end(), run[0], len(run))
        for run in runs
    ]
    return len(words), len(hit_positions), sorted(matched_ids), spans


@pytest.mark.parametrize("window_words_per_block", [10**6, 200])
def test_matches_brute_force_with_single_or_multiple_blocks(
    spark, as_if_large, monkeypatch, window_words_per_block
):
    monkeypatch.setattr(
        decontamination, "WINDOW_WORDS_PER_BLOCK", window_words_per_block
    )
    rng = random.Random(1)
    words = ["a", "A", "ab", "b", "É", "é", "7", "漢🏠", "c"]
    separators = [" ", "\n", ", ", "_", "-["]

    def generate_text(num_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randrange(3, 12))) for item_id in range(30)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, generate_text(6)),
        (101, "7 c"),
        (102, None),
        (103, " ?! "),
    ]
    texts = (
        [generate_text(rng.randrange(60)) for _ in range(150)]
        + [text for _, text in items] * 2
        + EDGE_CASE_TEXTS
    )
    result_df = find_contamination(
        documents(spark, texts), small_table(spark, items, ITEM_SCHEMA), window_words=4
    )
    assert rows(result_df) == [
        (doc_id, text, *reference_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_detects_reformatted_question_and_answer_at_end_of_long_document(spark):
    question = "Which river runs through the old town of Zürich on its way north?"
    reformatted = (
        "WHICH river -- runs\tthrough (the) old town of Zürich, on its way NORTH"
    )
    benchmark = small_table(
        spark,
        [("q1", question, "The Limmat.")],
        "name string, question string, answer string",
    )
    long_text = (
        "é "
        + " ".join(generate_words(random.Random(2), 400_000))
        + f" {reformatted}! It is the limmat"
    )
    docs = documents(
        spark, [long_text, "which river runs through the old town of Zürich"]
    )
    result_df = find_contamination(
        docs, benchmark, item_id_column="name", item_columns=["question", "answer"]
    )
    (*summary, spans), clean_row = rows(result_df.drop("text"))
    assert summary == [0, 400_018, 15, ["q1"]] and clean_row == (1, 9, 0, [], [])
    assert [long_text[span.start : span.end] for span in spans] == [
        reformatted,
        "the limmat",
    ]


def test_windows_do_not_span_documents_and_plan_has_no_shuffle(spark):
    docs = small_table(
        spark,
        enumerate(["one two", "three", "one two three"]),
        "doc_id bigint, text string",
    )
    result_df = find_contamination(
        docs.coalesce(1), small_table(spark, [(1, "one two three")], ITEM_SCHEMA)
    )
    assert rows(result_df.select("doc_id", "n_hit")) == [(0, 0), (1, 0), (2, 3)]
    assert "Exchange" not in physical_plan(result_df)


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    records = [
        (None, "a b", "x", 1),
        (1, None, None, None),
        (2, "c", "y", 2),
        (2, "c", "y", 2),
        (3, "B", "z", 3),
    ]
    docs = small_table(
        spark, records, "doc_id bigint, text string, spans string, row int"
    )
    benchmark = small_table(spark, [(9, "b"), (10, "b")], ITEM_SCHEMA).selectExpr(
        "*", "0 AS words", "'x' AS window"
    )
    result_df = find_contamination(docs, benchmark)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    ]
    assert [row[5] for row in rows(result_df)] == [["10", "9"], [], [], [], ["10", "9"]]
    assert rows(drop_contaminated(docs, benchmark)) == records[1:4]
    assert rows(drop_contaminated(docs, benchmark.limit(0))) == records
    assert find_contamination(docs.limit(0), benchmark).collect() == []
