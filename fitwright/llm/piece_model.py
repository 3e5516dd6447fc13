"""Parser for SentencePiece model files, which are serialised protocol buffers."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import Self

from fitwright.llm.environment import resolve_tokenizer_path


class PieceType(IntEnum):
    """Piece types, with the values used in the protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, then the ModelType values.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: pieces, scores and types indexed by id, and the text normalisation options."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool = False
    dummy_prefix: bool = True
    squeeze_spaces: bool = False

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Read a model file; by default `piece_bpe_32k.model` in the folder that `TOKENIZER_DIR` names."""
        return cls.parse(
            resolve_tokenizer_path(path, "piece_bpe_32k.model").read_bytes()
        )

    @classmethod
    def parse(cls, message: bytes) -> Self:
        """Parse a unigram or BPE model. Raises `ValueError` if its encoding cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(message))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = [piece.get(_KIND, PieceType.NORMAL.value) for piece in pieces]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and BPE models with the space mark in front of a word are supported."
            )
        if normalizer.get(_CHARACTER_MAP) or {
            PieceType.USER_DEFINED,
            PieceType.UNUSED,
        } & set(piece_types):
            raise ValueError(
                "Models with normalisation rules, user-defined or unused pieces are not supported."
            )
        return cls(
            [piece[_TEXT].decode() for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            piece_types,
            model_type == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def ids(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
