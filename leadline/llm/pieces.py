"""Encode text to token IDs and decode it back using a SentencePiece BPE model.

The model is loaded once and broadcast, and rows are processed independently, so there is no shuffle. Segmentation
is implemented in ``backtracking``. Token IDs are packed as little-endian uint32, as in ``packing``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from leadline.llm.backtracking import BacktrackingTokenizer
from leadline.llm.piece_model import (
    SPACE_MARK,
    PieceKind,
    PieceModel,
    format_byte_piece,
)
from leadline.llm.tasks import flat_map, make_struct_udf
from leadline.llm.tokens import resolve_vocabulary_file

DEFAULT_MODEL = "piece_bpe_32k.model"
ID_BYTES = 4

# Per-worker memory budget for the word-to-IDs cache, and the overhead per cache entry.
_MEMORY_BYTES, _ENTRY_BYTES = 96 << 20, 130

_WORD_PATTERN = re.compile(r" *+[^ ]+| +")
_CROSS_WORD_PATTERN = re.compile(r"[^ ] ")
_REPEATED_SPACES_PATTERN = re.compile(" {2,}")
# Piece kinds that decode to their literal text.
_TEXT_PIECE_KINDS = (PieceKind.NORMAL, PieceKind.USER_DEFINED)
# During decoding, surrogates represent non-ASCII bytes and control tokens, which terminate a byte run.
_CONTROL_SENTINEL = "\udc00"
_HIGH_BYTES_PATTERN = re.compile("[\udc80-\udcff]+")
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, begin: bool = True, end: bool = True
) -> DataFrame:
    """Encode each full ``text`` into an ``ids`` column, exactly matching the sentencepiece library without sampling.

    ``begin`` and ``end`` add the model's BOS and EOS tokens. The model defaults to ``DEFAULT_MODEL`` under
    ``TOKENIZER_DIR``; only the driver needs the file. Strings like '<s>' are treated as ordinary text, while
    user-defined pieces always map to their own IDs.

    Null text is treated as empty and produces only BOS and EOS. Time and memory are linear in text length, even
    without spaces. Duplicate rows are preserved, empty input returns an empty DataFrame, and an existing ``ids``
    column is overwritten.
    """
    model = PieceModel.read(resolve_vocabulary_file(model_file, DEFAULT_MODEL))
    bos = _encode_control_token(model, model.begin_piece, begin)
    eos = _encode_control_token(model, model.end_piece, end)
    codec = _broadcast_codec(docs.sparkSession, model)

    def encode_batch(texts: list[str | None]) -> Iterator[tuple]:
        return ((bos + codec.value.encode(text or "") + eos,) for text in texts)

    return docs.withColumn(
        "ids",
        make_struct_udf(docs.sparkSession, encode_batch, "ids binary")("text")["ids"],
    )


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, matching the sentencepiece library.

    Control tokens are dropped, and each byte piece that is not part of valid UTF-8 decodes to U+FFFD. The result
    is null if ``ids`` is null, ends in a truncated ID or contains an out-of-range ID. Duplicate rows are preserved,
    empty input returns an empty DataFrame, and an existing ``decoded`` column is overwritten.
    """
    codec = _broadcast_codec(
        df.sparkSession,
        PieceModel.read(resolve_vocabulary_file(model_file, DEFAULT_MODEL)),
    )

    def decode_batch(sequences: list[bytes | None]) -> Iterator[tuple]:
        return ((codec.value.decode(ids),) for ids in sequences)

    return df.withColumn(
        "decoded",
        make_struct_udf(df.sparkSession, decode_batch, "text string")("ids")["text"],
    )


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode and then decode each document, returning ``doc_id``, ``ids`` and ``decoded``.

    Both steps share one Python worker; chaining ``encode_pieces`` and ``decode_pieces`` would need one each.
    """
    model = PieceModel.read(resolve_vocabulary_file(model_file, DEFAULT_MODEL))
    bos, eos = (
        _encode_control_token(model, piece, is_wanted=True)
        for piece in (model.begin_piece, model.end_piece)
    )
    codec = _broadcast_codec(docs.sparkSession, model)

    def encode_and_decode(doc_id: object, text: str | None) -> Iterator[tuple]:
        ids = bos + codec.value.encode(text or "") + eos
        yield doc_id, ids, codec.value.decode(ids)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return flat_map(docs.select("doc_id", "text"), encode_and_decode, schema)


@dataclass(frozen=True)
class PieceCodec:
    """Broadcastable SentencePiece encoder and decoder. Lookup tables are built lazily, once per worker."""

    model: PieceModel

    def encode(self, text: str) -> bytes:
        ids = b"".join(
            map(
                self._word_ids.__getitem__,
                self._word_ids.words_of(self._normalised(text)),
            )
        )
        return (
            ids
            if self.model.falls_back_to_bytes
            else _collapse_repeated_id(ids, self._word_ids.unknown_id)
        )

    def decode(self, packed_ids: bytes | None) -> str | None:
        if packed_ids is None or len(packed_ids) % ID_BYTES:
            return None
        ids = np.frombuffer(packed_ids, "<u4")
        pieces = self.model.pieces
        if ids.max(initial=0) >= len(pieces):
            return None
        text = _HIGH_BYTES_PATTERN.sub(
            _decode_byte_run, "".join(self._surfaces[ids].tolist())
        ).replace(_CONTROL_SENTINEL, "")
        return (
            text[self._added_spaces(ids) :]
            if self.model.adds_space or self.model.drops_spaces
            else text
        )

    def _normalised(self, text: str) -> str:
        """Apply the model's whitespace rules. A literal ``SPACE_MARK`` is a space, but is only stripped if trailing."""
        if self.model.drops_spaces:
            text = _REPEATED_SPACES_PATTERN.sub(" ", text.lstrip(" "))
        normalised = (" " + text if text and self.model.adds_space else text).replace(
            SPACE_MARK, " "
        )
        return normalised.rstrip(" ") if self.model.drops_spaces else normalised

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip from decoded text.

        One is stripped from the first non-control piece. If that leaves it empty and ``drops_spaces`` is set,
        the same applies to the next piece.
        """
        n_spaces = 0
        for text, _, kind in map(self.model.pieces.__getitem__, ids):
            n_spaces += kind in _TEXT_PIECE_KINDS and text.startswith(SPACE_MARK)
            if kind != PieceKind.CONTROL and not (
                self.model.drops_spaces and text == SPACE_MARK
            ):
                break
        return n_spaces

    @cached_property
    def _word_ids(self) -> _WordIdCache:
        return _WordIdCache(self.model)

    @cached_property
    def _surfaces(self) -> np.ndarray:
        special = {
            format_byte_piece(value): bytes([value]).decode(errors="surrogateescape")
            for value in range(256)
        }
        special |= dict.fromkeys(
            self.model.ids_of(PieceKind.CONTROL), _CONTROL_SENTINEL
        )
        special |= dict.fromkeys(
            self.model.ids_of(PieceKind.UNKNOWN), self.model.unknown_surface
        )
        pieces = self.model.pieces
        return np.array(
            [
                _restore_spaces(text) if kind in _TEXT_PIECE_KINDS else special[text]
                for text, _, kind in pieces
            ],
            object,
        )


class _WordIdCache(dict):
    """Cache of packed token IDs by word, populated on a miss and cleared when it exceeds its memory budget."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        # SentencePiece replaces spaces with SPACE_MARK before merging, so a piece with a literal space never matches.
        normal_ids = {
            _restore_spaces(text): token_id
            for text, token_id in model.ids_of(PieceKind.NORMAL).items()
            if " " not in text
        }
        user_defined_ids = {
            _restore_spaces(text): token_id
            for text, token_id in model.ids_of(PieceKind.USER_DEFINED).items()
        }
        byte_ids = model.ids_of(PieceKind.BYTE)
        (self.unknown_id,) = model.ids_of(PieceKind.UNKNOWN).values()
        self._backtracker = BacktrackingTokenizer(
            {
                piece: model.pieces[token_id].score
                for piece, token_id in normal_ids.items()
            }
        )
        self._piece_ids = {
            piece: _pack_id(token_id) for piece, token_id in normal_ids.items()
        }
        self._fixed_ids = {
            piece: _pack_id(token_id) for piece, token_id in user_defined_ids.items()
        }
        self._fixed = re.compile(
            f"({'|'.join(map(re.escape, sorted(user_defined_ids, key=len, reverse=True)))})"
        )
        self._byte_ids = [
            _pack_id(byte_ids.get(format_byte_piece(value), self.unknown_id))
            for value in range(256)
        ]
        self._pieces_span_words = any(map(_CROSS_WORD_PATTERN.search, normal_ids))
        self._held = 0

    def words_of(self, text: str) -> list[str]:
        """Pre-tokenize text only at boundaries no piece can cross: around user-defined pieces and before space runs."""
        if not self._fixed_ids:
            return self._cut_at_spaces(text)
        return [
            word
            for part in self._fixed.split(text)
            for word in self._cut_at_spaces(part)
        ]

    def _cut_at_spaces(self, text: str) -> list[str]:
        return (
            [text]
            if self._pieces_span_words or text in self._fixed_ids
            else _WORD_PATTERN.findall(text)
        )

    def __missing__(self, word: str) -> bytes:
        if word in self._fixed_ids:
            return self._fixed_ids[word]
        if self._held > _MEMORY_BYTES:
            self.clear()
            self._held = 0
        ids = b"".join(
            [
                self._piece_ids.get(piece) or self._as_bytes(piece)
                for piece in self._backtracker.split(word)
            ]
        )
        self[word] = ids
        self._held += _ENTRY_BYTES + len(word) + len(ids)
        return ids

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[value] for value in character.encode())


def _broadcast_codec(spark: SparkSession, model: PieceModel) -> Broadcast:
    return spark.sparkContext.broadcast(PieceCodec(model))


def _encode_control_token(model: PieceModel, piece: str, is_wanted: bool) -> bytes:
    control_ids = model.ids_of(PieceKind.CONTROL)
    if is_wanted and piece not in control_ids:
        raise ValueError(f"the model has no control piece {piece}")
    return _pack_id(control_ids[piece]) if is_wanted else b""


def _collapse_repeated_id(packed_ids: bytes, token_id: int) -> bytes:
    ids = np.frombuffer(packed_ids, "<u4")
    return np.delete(
        ids, np.flatnonzero((ids[:-1] == token_id) & (ids[1:] == token_id))
    ).tobytes()


def _pack_id(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def _restore_spaces(piece: str) -> str:
    return piece.replace(SPACE_MARK, " ")


def _decode_byte_run(run: re.Match) -> str:
    return (
        run[0]
        .encode(errors="surrogateescape")
        .decode(errors="surrogateescape")
        .translate(_INVALID_BYTE_REPLACEMENTS)
    )
