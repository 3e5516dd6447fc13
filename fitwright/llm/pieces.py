"""SentencePiece encoding and decoding of DataFrame columns. All operations are projections and need no shuffle."""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array
from fitwright.llm.batches import add_columns
from fitwright.llm.piece_lanes import VectorizedSegmenter
from fitwright.llm.piece_lattice import LatticeSegmenter
from fitwright.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# Maximum word length for the vectorised segmenter. Longer words are too rare to benefit from vectorisation.
MAX_VECTORIZED_CHARS = 48

# Sentinel ids for an out-of-vocabulary character and for a position where no piece ends.
_NO_PIECE, _INSIDE = -1, -2


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add `piece_ids`, matching the SentencePiece library's encoding of the full text without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. Out-of-vocabulary characters use byte fallback
    if the model has byte pieces; otherwise each run of them becomes one unknown id. Rows are encoded
    independently, so duplicates, nulls in other columns and empty DataFrames need no special handling.
    """
    encode = _PieceEncoder(docs.sparkSession.sparkContext, model)
    return add_columns(
        docs,
        [as_column(text_column)],
        lambda texts: [encode(texts)],
        "piece_ids array<int>",
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add a `decoded` column with the text for the ids, or null if the array is null.

    With byte pieces, the round trip is lossless except for whitespace that the model collapses and for a
    literal U+2581, which decodes to a space. Control ids are skipped, null or out-of-range ids are treated
    as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode = _PieceDecoder(docs.sparkSession.sparkContext, model)
    return add_columns(
        docs, [as_column(ids_column)], lambda ids: [decode(ids)], "decoded string"
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add `piece_ids`, their count `n_pieces`, and `restored`, which is true if the text round-trips or is null.

    Uses one Python worker per task, whereas chaining `encode_pieces` and `decode_pieces` would use two.
    """
    encode, decode = (
        codec_cls(docs.sparkSession.sparkContext, model)
        for codec_cls in (_PieceEncoder, _PieceDecoder)
    )

    def round_trip(texts: pa.Array) -> tuple:
        ids = encode(texts)
        return ids, ids.value_lengths(), pc.equal(decode(ids), texts).fill_null(True)

    schema = "piece_ids array<int>, n_pieces int, restored boolean"
    return add_columns(docs, [as_column(text_column)], round_trip, schema)


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Unpickles to the wrapped value via cloudpickle. A plain broadcast would import its class on the executors."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class _PieceEncoder:
    """Encodes batches of text. If no piece spans a word boundary, each distinct word is segmented once per batch."""

    def __init__(self, sc: SparkContext, model: PieceModel):
        vocab = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece, piece_id in model.ids(PieceType.NORMAL).items()
        }
        scores = {piece: model.scores[piece_id] for piece, piece_id in vocab.items()}
        byte_ids = model.ids(PieceType.BYTE)
        self.ids = sc.broadcast(vocab)
        self.tables = sc.broadcast(LatticeSegmenter.tables(scores, model.is_bpe))
        segmenter = VectorizedSegmenter(scores, model.is_bpe)
        self.lanes = sc.broadcast(_SelfContainedPickle(segmenter))
        self.symbol_ids = np.array(
            [
                *(vocab.get(symbol, _NO_PIECE) for symbol in segmenter.symbols),
                _NO_PIECE,
            ],
            np.int32,
        )
        self.byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256) if byte_ids]
        )
        self.unknown = model.kinds.index(PieceType.UNKNOWN)
        self.by_words = " " in vocab and not any(
            " " in piece.lstrip(" ") for piece in vocab
        )
        self.prefix = " " * model.dummy_prefix
        self.squeeze_spaces = model.squeeze_spaces
        self.segmenter = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = from_binary_array(
            pa.array(
                map(self._prepared, texts.cast(pa.binary()).to_pylist()), pa.string()
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self.by_words
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._words_ids(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)]
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def _words_ids(self, words: pa.Array) -> pa.Array:
        text = from_binary_array(words)[0].tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        bounds = lengths_to_offsets(lengths)
        is_short = lengths <= MAX_VECTORIZED_CHARS
        ids_by_end = np.full(len(chars), _INSIDE, np.int32)
        piece_ends, symbols = self.lanes.value.cut(
            chars, bounds[:-1][is_short], lengths[is_short]
        )
        ids_by_end[piece_ends] = self.symbol_ids[symbols]
        for start, end in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
            self.segmenter = self.segmenter or LatticeSegmenter(*self.tables.value)
            pieces, vocab = self.segmenter.cut(text[start:end]), self.ids.value
            ids_by_end[start - 1 + np.cumsum(list(map(len, pieces)))] = [
                vocab.get(piece, _NO_PIECE) for piece in pieces
            ]
        piece_ends = np.flatnonzero(ids_by_end != _INSIDE)
        return self._with_fallback(
            ids_by_end[piece_ends],
            chars[piece_ends],
            np.searchsorted(piece_ends, bounds),
        )

    def _with_fallback(
        self, ids: np.ndarray, chars: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Return each word's ids, replacing out-of-vocabulary characters with byte pieces or the unknown id."""
        is_oov = ids == _NO_PIECE
        counts = np.ones(len(ids), np.int64)
        if len(self.byte_ids):
            text = chars[is_oov].tobytes().decode("utf-32-le").replace(" ", SPACE_MARK)
            data = np.frombuffer(text.encode(), np.uint8)
            counts[is_oov] = np.diff(
                np.flatnonzero(data & 0xC0 != 0x80), append=len(data)
            )
            fallback = self.byte_ids[data]
        else:
            counts[1:] = ~(is_oov[1:] & is_oov[:-1])
            counts[bounds[:-1]] = 1
            fallback = self.unknown
        ids = np.repeat(ids, counts)
        ids[ids == _NO_PIECE] = fallback
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[bounds].astype(np.int32), ids
        )

    def _prepared(self, raw: bytes | None) -> str:
        text = (raw or b"").decode(errors="replace")
        if self.squeeze_spaces:
            text = " ".join(filter(None, text.split(" "))).rstrip(f" {SPACE_MARK}")
        return text and self.prefix + text.replace(SPACE_MARK, " ")


class _PieceDecoder:
    """Decodes batches of id lists with a single vectorised lookup of the pieces' bytes."""

    def __init__(self, sc: SparkContext, model: PieceModel):
        self.surfaces = sc.broadcast(
            pa.array(map(_piece_to_bytes, model.pieces, model.kinds), pa.binary())
        )
        self.has_prefix = np.array(
            [
                piece.startswith(SPACE_MARK) and model.dummy_prefix
                for piece in model.pieces
            ]
        )
        self.is_control = np.array(model.kinds) == PieceType.CONTROL
        self.unknown = model.kinds.index(PieceType.UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.is_control)), self.unknown, ids)
        bounds = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_control = self.is_control[ids]
        ids = ids[~is_control]
        bounds = bounds - np.searchsorted(np.flatnonzero(is_control), bounds)
        data, offsets = from_binary_array(self.surfaces.value.take(ids))
        has_prefix = np.append(self.has_prefix[ids], False)[bounds[:-1]].tolist()
        rows = zip(
            to_binary_array(data, offsets[bounds]).to_pylist(),
            has_prefix,
            id_lists.is_valid().to_pylist(),
        )
        texts = [
            text[prefix_len:].decode(errors="replace") if is_valid else None
            for text, prefix_len, is_valid in rows
        ]
        return pa.array(texts, pa.string())


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == PieceType.BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}
        .get(kind, piece.replace(SPACE_MARK, " "))
        .encode()
    )
