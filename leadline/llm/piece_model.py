"""Parse the pieces, scores and tokenization settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# The marker SentencePiece uses to represent a space within a piece.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers from the public protobuf schema, for the model, trainer spec and normaliser spec respectively.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_DROPS_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its settings. A piece's token ID is its index in ``pieces``.

    ``adds_space`` prepends a space to non-empty text. ``drops_spaces`` collapses repeated spaces and strips
    leading and trailing ones. ``falls_back_to_bytes`` encodes out-of-vocabulary characters as bytes; without it,
    each run of such characters becomes a single unknown token.
    """

    pieces: tuple[Piece, ...]
    adds_space: bool
    drops_spaces: bool
    falls_back_to_bytes: bool
    unknown_surface: str
    begin_piece: str
    end_piece: str

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a model file, raising ``ValueError`` if its tokenization cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = tuple(
            _piece(dict(_iter_protobuf_fields(value)))
            for number, value in fields
            if number == _PIECE
        )
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        unsupported = {
            "is not of the merge type (BPE)": trainer.get(_MODEL_TYPE)
            != _BPE_MODEL_TYPE,
            "rewrites characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or normaliser.get(_MARKS_SPACES) == 0,
            "has unused pieces": any(kind == PieceKind.UNUSED for _, _, kind in pieces),
            "has a plain space in a user-defined piece": any(
                kind == PieceKind.USER_DEFINED and " " in text
                for text, _, kind in pieces
            ),
        }
        if any(unsupported.values()):
            raise ValueError(
                f"the model {path} {' and '.join(reason for reason, applies in unsupported.items() if applies)}"
            )
        return cls(
            pieces,
            bool(normaliser.get(_ADDS_SPACE, True)),
            bool(normaliser.get(_DROPS_SPACES, True)),
            bool(trainer.get(_BYTE_FALLBACK)),
            trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            trainer.get(_BEGIN_PIECE, b"<s>").decode(),
            trainer.get(_END_PIECE, b"</s>").decode(),
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        return {
            piece.text: token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def format_byte_piece(value: int) -> str:
    return f"<0x{value:02X}>"


def _piece(fields: dict) -> Piece:
    return Piece(
        fields[1].decode(),
        struct.unpack("<f", fields.get(2, bytes(4)))[0],
        PieceKind(fields.get(3, PieceKind.NORMAL)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an int for varints, bytes for fixed-width or length-delimited fields."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        yield number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
