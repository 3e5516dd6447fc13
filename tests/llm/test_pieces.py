import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.piece_lanes import VectorizedSegmenter
from fitwright.llm.piece_lattice import LatticeSegmenter
from fitwright.llm.piece_model import PieceType, PieceModel
from fitwright.llm.pieces import decode_pieces, encode_and_verify, encode_pieces
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import EDGE_CASE_TEXTS, documents

# Serialized protobuf fields. Appending one to a model file overrides the corresponding setting.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORDS = b"\x12\x02\x18\x03"
NO_PREFIX = b"\x1a\x02\x18\x00"
SQUEEZED = b"\x1a\x02\x20\x01"
WITH_RULES = b"\x1a\x03\x12\x01x"


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def cuts(text, pieces):
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from ([piece, *rest] for rest in cuts(text[len(piece) :], pieces))


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_viterbi_finds_highest_scoring_segmentation(extra_scores, text):
    scores = {"a": -5, "b": -5} | extra_scores
    segmentation = LatticeSegmenter(*LatticeSegmenter.tables(scores, is_bpe=False)).cut(
        text
    )
    assert "".join(segmentation) == text
    assert sum(map(scores.get, segmentation)) == max(
        sum(map(scores.get, candidate)) for candidate in cuts(text, scores)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-5, -1)),
    st.text("aabbc", max_size=14),
)
def test_viterbi_matches_greedy_bpe_merging(scores, text):
    pieces = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        i = min(merges)[1]
        pieces[i : i + 2] = ["".join(pieces[i : i + 2])]
    assert (
        LatticeSegmenter(
            *LatticeSegmenter.tables({"a": -9, "b": -9} | scores, is_bpe=True)
        ).cut(text)
        == pieces
    )


@pytest.mark.parametrize("is_bpe", [False, True])
@settings(deadline=None, max_examples=200)
@given(
    longer=st.dictionaries(
        st.text("aabbc", min_size=2, max_size=4), st.integers(-5, -1)
    ),
    words=st.lists(st.text("aaabbbcd", min_size=1, max_size=14), max_size=6),
)
@example(longer={"bc": -1, "cb": -1}, words=["cbc"])
def test_vectorized_segmenter_matches_per_word_segmentation(is_bpe, longer, words):
    # "c" only appears in multi-character pieces; "d" does not appear in any piece.
    scores = {"a": -6, "b": -6} | longer
    text = "".join(words)
    lengths = np.array(list(map(len, words)), int)
    vectorized = VectorizedSegmenter(scores, is_bpe)
    lattice = LatticeSegmenter(*LatticeSegmenter.tables(scores, is_bpe))
    ends, symbols = vectorized.cut(
        np.array(list(map(ord, text)), np.uint32),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    actual = [
        text[end] if symbol == vectorized.stranger else vectorized.symbols[symbol]
        for end, symbol in zip(ends, symbols)
    ]
    assert actual == [piece for word in words for piece in lattice.cut(word)]
    assert (ends + 1).tolist() == np.cumsum(list(map(len, actual))).tolist()


@pytest.mark.parametrize("change", [b"", NO_PREFIX, SQUEEZED])
def test_encoding_and_decoding_match_sentencepiece(
    spark, as_if_large, model_file, change
):
    reference = SentencePieceProcessor(model_proto=model_file + change)
    model = PieceModel.parse(model_file + change)
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "a▁b ▁",
        " " * 37 + "x" + " " * 5,
        "a" * 50_001,
        "international " * 20_000,
    ]
    texts += ["🏠é\n" * length for length in (15, 16, 17)]
    texts += [
        "".join(rng.choices(model.pieces[259:], k=30)).replace("▁", " ")
        for _ in range(300)
    ]
    for _, text, ids, decoded in decode_pieces(
        encode_pieces(documents(spark, texts), model), model
    ).collect():
        assert ids == (None if text is None else reference.encode(text))
        assert decoded == (None if text is None else reference.decode([ids])[0])
        assert decoded == text or change == SQUEEZED or "▁" in text


def test_verification_flags_text_that_fails_round_trip(spark):
    verified_df = encode_and_verify(
        documents(spark, [None, "", "a b", "a▁b"]), PieceModel.load()
    )
    assert [row[-2:] for row in rows(verified_df)] == [
        (None, True),
        (0, True),
        (2, True),
        (2, False),
    ]


def test_unigram_encoding_matches_sentencepiece(spark, model_file):
    unigram_proto = model_file + AS_UNIGRAM
    reference = SentencePieceProcessor(model_proto=unigram_proto)
    model = PieceModel.parse(unigram_proto)
    for row in encode_pieces(
        documents(spark, ["Unbelievable results", "schön 🏠 漢字"]), model
    ).collect():
        assert row.piece_ids == reference.encode(row.text)


def test_consecutive_unknown_characters_collapse_to_one_id_without_byte_fallback(spark):
    model = PieceModel(
        ["<unk>", "▁", "a", "▁a"],
        [0, -3, -3, -1],
        [PieceType.UNKNOWN, *[PieceType.NORMAL] * 3],
    )
    actual = decode_pieces(
        encode_pieces(documents(spark, ["axyza x"]), model), model
    ).first()
    assert (actual.piece_ids, actual.decoded) == ([3, 0, 2, 1, 0], "a ⁇ a  ⁇ ")


def test_decodes_control_ids_invalid_utf8_and_out_of_range_ids(spark, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    id_lists = [
        [1, *reference.encode("Hi there"), 2],
        [0, 259],
        [reference.piece_to_id("<0xC3>")],
        [1],
        [None, -1, 10**6],
    ]
    ids_df = small_table(spark, enumerate(id_lists), "doc_id int, piece_ids array<int>")
    actual = [row[-1] for row in rows(decode_pieces(ids_df, PieceModel.load()))]
    assert actual == reference.decode([*id_lists[:-1], [0, 0, 0]])


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    model = PieceModel.load()
    docs_df = small_table(
        spark,
        [(None, "a", "old", 1)] * 2,
        "doc_id int, text string, piece_ids string, decoded int",
    )
    assert (
        rows(decode_pieces(encode_pieces(docs_df, model), model))
        == [(None, "a", [model.pieces.index("▁a")], "a")] * 2
    )
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).collect() == []


@pytest.mark.parametrize("change", [AS_WORDS, WITH_RULES])
def test_rejects_unsupported_models(model_file, change):
    with pytest.raises(ValueError, match="supported"):
        PieceModel.parse(model_file + change)
