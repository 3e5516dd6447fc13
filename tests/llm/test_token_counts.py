import os
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitwright.llm import segment_tree, token_counts
from fitwright.llm.segment_tree import Edit, SegmentTree, splice_edits
from fitwright.llm.token_counts import ByteBpe, apply_edits, count_tokens
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import EDGE_CASE_TEXTS, documents

EDIT_SCHEMA = "doc_id bigint, start int, end int, replacement string"
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    "\x1f",
    "12",
    "!",
    "é",
    "漢",
    "🏠",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
RELATIVE_POSITIONS = st.floats(0, 1)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteBpe(spark)


@pytest.fixture(scope="module")
def recount():
    """Return a reference token counter that uses a different library and file for the same vocabulary."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    return lambda text: len(reference.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, max_examples=300)
@given(
    TEXTS,
    st.lists(
        st.lists(st.tuples(RELATIVE_POSITIONS, RELATIVE_POSITIONS, TEXTS), max_size=4),
        max_size=4,
    ),
    st.integers(1, 6),
)
def test_segment_tree_matches_full_recount_after_each_edit_batch(
    tokenizer, recount, text, edit_batches, leaf_chars
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segment_tree, "LEAF_CHARS", leaf_chars)
        tree = SegmentTree.of(text, tokenizer.count)
        for batch in [[(0, 0, "")], *edit_batches]:
            offsets = iter(
                sorted(
                    round(fraction * len(text))
                    for *bounds, _ in batch
                    for fraction in bounds
                )
            )
            edits = [
                Edit(next(offsets), next(offsets), replacement)
                for *_, replacement in batch
            ]
            tree.edit(text, edits, tokenizer.count)
            for start, end, replacement in reversed(edits):
                text = text[:start] + replacement + text[end:]
            assert (tree.chars[1], tree.total) == (len(text), recount(text))
            internal_nodes = range(1, len(tree.tokens) // 2)
            assert all(
                tree.tokens[node] == sum(tree.tokens[2 * node : 2 * node + 2])
                for node in internal_nodes
            )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encoding_whitespace_runs_separately_preserves_token_count(
    tokenizer, recount, text
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "LONG_RUN", 1)
        assert tokenizer.count(text) == recount(text)


def test_counts_are_exact_for_long_runs_of_spaces_newlines_or_letters(
    spark, tokenizer, recount
):
    texts = [f"the {character * 2_000_000}end" for character in " \na"]
    counts_df = count_tokens(documents(spark, texts), tokenizer)
    assert rows(counts_df.select("doc_id", "n_tokens")) == list(
        enumerate(map(recount, texts))
    )


def test_bulk_insertions_encode_each_leaf_at_most_once_and_rebuild_tree_once(
    tokenizer, recount, monkeypatch
):
    text = "It's a rather long text.\n" * 40_000
    sums_spy = Mock(wraps=segment_tree._sums)
    edits = [
        Edit(offset, offset, " a new sentence" * 10)
        for offset in range(0, len(text), 500)
    ]
    tree = SegmentTree.of(text, tokenizer.count)
    monkeypatch.setattr(segment_tree, "_sums", sums_spy)
    assert tree.edit(text, edits, tokenizer.count) < len(edits) * (
        150 + 2 * segment_tree.LEAF_CHARS
    )
    assert (len(edits), sums_spy.call_count, tree.total) == (
        2000,
        2,
        recount(splice_edits(text, edits)),
    )


def test_rejects_document_exceeding_edit_limit(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_EDITS", 2)
    edits_df = small_table(
        spark, [(0, offset, offset, "x") for offset in range(3)], EDIT_SCHEMA
    )
    with pytest.raises(ValueError, match="Document 0 has over 2 edits"):
        apply_edits(
            count_tokens(documents(spark, ["abc"]), tokenizer), edits_df, tokenizer
        )


def test_persisted_trees_update_incrementally_across_edit_batches(
    spark, as_if_large, tokenizer, recount, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "It's a rather long text.\n\n" * 20_000]
    count_tokens(documents(spark, texts), tokenizer).write.parquet(
        str(tmp_path / "trees")
    )
    counts_df = spark.read.parquet(str(tmp_path / "trees"))
    assert rows(counts_df.select("doc_id", "n_tokens")) == list(
        enumerate(map(recount, texts))
    )
    for replacement in (" they'll say ", ""):
        texts = [text or "" for text in texts]
        edits = [
            (doc_id, len(text) // 2, len(text) // 2 + 3, replacement)
            for doc_id, text in enumerate(texts)
        ]
        texts = [
            text[:start] + replacement + text[end:]
            for text, (_, start, end, _) in zip(texts, edits)
        ]
        counts_df = apply_edits(
            counts_df, small_table(spark, edits, EDIT_SCHEMA), tokenizer
        )
    actual = rows(counts_df.select("doc_id", "text", "n_tokens", "reencoded_chars"))
    assert [row[1:3] for row in actual] == [(text, recount(text)) for text in texts]
    assert actual[-1][-1] < 3 * segment_tree.LEAF_CHARS


def test_handles_malformed_edits_duplicate_rows_and_column_collisions(
    spark, tokenizer, recount
):
    records = [(1, "abcdefgh", "x", "y")] * 2 + [
        (2, None, None, None),
        (None, "no id", "x", "y"),
    ]
    docs_df = small_table(
        spark, records, "doc_id bigint, text string, n_edits string, start string"
    )
    edits = [
        (1, -5, 1, "A"),
        (1, 2, 4, "X"),
        (1, 2, 4, "X"),
        (1, 3, 5, None),
        (1, 7, 6, "+"),
        (1, 99, 99, "!"),
    ]
    edits += [(1, None, 3, "never"), (None, 0, 1, "never"), (9, 0, 1, "never")]
    edited_df = apply_edits(
        count_tokens(docs_df, tokenizer),
        small_table(spark, edits, EDIT_SCHEMA),
        tokenizer,
    )
    expected = [
        (None, "no id", 0, "y"),
        *[(1, "AbXfg+h!", 5, "y")] * 2,
        (2, None, 0, None),
    ]
    actual = rows(edited_df.select("doc_id", "text", "n_edits", "start", "n_tokens"))
    assert actual == [(*row, recount(row[1])) for row in expected]
    assert (
        apply_edits(
            count_tokens(docs_df.limit(0), tokenizer),
            small_table(spark, [], EDIT_SCHEMA),
            tokenizer,
        ).collect()
        == []
    )
