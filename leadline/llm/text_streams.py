"""Streaming decoders over text blocks. State carries across blocks, so block boundaries do not affect the output.

Binary data is represented as Latin-1 strings (code points 0 to 255).
"""

from __future__ import annotations

import binascii
import bz2
import gzip
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import zstandard

# A replayable text source: each call iterates over the blocks from the start.
BlockSource = Callable[[], Iterable[str]]

_READ_BYTES = 1 << 16
_MAX_ESCAPE_LENGTH = 12
# Minimum length of a base64 run, and minimum line length for a run to wrap onto the next line.
SHORTEST_RUN, FULL_LINE = 16, 60
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)


def coalesce_blocks(blocks: Iterable[str], size: float) -> Iterator[str]:
    """Merge consecutive blocks so that all but the last have at least ``size`` characters."""
    buffer, length = [], 0
    for block in blocks:
        if length >= size:
            yield "".join(buffer)
            buffer, length = [], 0
        buffer.append(block)
        length += len(block)
    yield "".join(buffer)


def split_at_escape_boundaries(blocks: Iterable[str]) -> Iterator[str]:
    """Realign blocks so no escape sequence is split. Assumes no escape contains a second '%', '&' or backslash."""
    remainder = ""
    for block in blocks:
        text = remainder + block
        split_index = max(text.rfind(prefix, -_MAX_ESCAPE_LENGTH) for prefix in "%&\\")
        text, remainder = (
            (text, "") if split_index < 0 else (text[:split_index], text[split_index:])
        )
        yield text
    yield remainder


def decode_base64_blocks(blocks: Iterable[str], skipped: int) -> Iterator[str]:
    """Decode standard or URL-safe base64, ignoring the first ``skipped`` base64 characters."""
    buffer = ""
    for block in blocks:
        buffer += block.translate(_TO_STANDARD_BASE64)
        buffer, skipped = buffer[skipped:], max(skipped - len(buffer), 0)
        aligned_length = len(buffer) - len(buffer) % 4
        yield binascii.a2b_base64(buffer[:aligned_length]).decode("latin-1")
        buffer = buffer[aligned_length:]
    if len(buffer) > 1:
        yield binascii.a2b_base64(buffer + "==").decode("latin-1")


def find_base64_runs(
    blocks: BlockSource, pattern: re.Pattern, max_buffer_size: int
) -> Iterator[tuple[int, int, BlockSource]]:
    """Yield the start offset, end offset and text source of each match of a base64 pattern.

    If a match outgrows ``max_buffer_size``, only its tail is buffered, prefixed by a full placeholder line.
    Its text is then re-read from the source.
    """
    buffer, offset, overflow_start = "", 0, None
    for block, next_block in pairwise(chain(blocks(), [None])):
        buffer += block
        carry_start = max(len(buffer) - SHORTEST_RUN, 0)
        for match in pattern.finditer(buffer):
            if next_block is not None and match.end() + len("\r\n") >= len(buffer):
                carry_start = match.start()
                break
            if overflow_start is None:
                yield offset + match.start(), offset + match.end(), partial(
                    iter, [match[0]]
                )
            else:
                yield overflow_start, offset + match.end(), partial(
                    _slice_blocks, blocks, overflow_start, offset + match.end()
                )
            carry_start = max(carry_start, match.end())
            overflow_start = None
        buffer = buffer[carry_start:]
        offset = offset + carry_start
        if len(buffer) > max_buffer_size + 3 * FULL_LINE:
            overflow_start = offset if overflow_start is None else overflow_start
            buffer, offset = (
                "A" * FULL_LINE + buffer[-2 * FULL_LINE :],
                offset + len(buffer) - 3 * FULL_LINE,
            )


def _slice_blocks(blocks: BlockSource, start: int, end: int) -> Iterator[str]:
    for block in blocks():
        if start < len(block):
            yield block[max(start, 0) : end]
        start, end = start - len(block), end - len(block)
        if end <= 0:
            return


class _BlockReader(io.RawIOBase):
    def __init__(self, blocks: Iterable[str]) -> None:
        self._blocks = filter(None, blocks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, target: bytearray) -> int:
        if bytes_read := self._current.readinto(target):
            return bytes_read
        self._current = io.BytesIO(
            next(self._blocks, "").encode("latin-1", errors="replace")
        )
        return self._current.readinto(target)


class _ZlibReader:
    def __init__(self, source: io.BufferedIOBase) -> None:
        self._source = source
        self._inflater = zlib.decompressobj()

    def read1(self, size: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _READ_BYTES
            )
            if (data := self._inflater.decompress(compressed, size)) or not compressed:
                return data
        return b""


# Maps each codec name to its magic bytes and stream opener.
COMPRESSION_CODECS = {
    "gzip": (("\x1f\x8b",), gzip.open),
    "zlib": (("\x78\x01", "\x78\x5e", "\x78\x9c", "\x78\xda"), _ZlibReader),
    "bzip2": (("BZh",), bz2.open),
    "xz": (("\xfd7zXZ\x00",), lzma.open),
    "zstd": (("\x28\xb5\x2f\xfd",), zstandard.open),
}


def inflated(blocks: Iterable[str], compression: str, max_bytes: int) -> Iterator[str]:
    """Yield decompressed blocks until the stream ends, decompression fails or the output exceeds ``max_bytes``."""
    stream = COMPRESSION_CODECS[compression][1](io.BufferedReader(_BlockReader(blocks)))
    try:
        while max_bytes >= 0 and (data := stream.read1(_READ_BYTES)):
            max_bytes -= len(data)
            yield data.decode("latin-1")
    except _DECOMPRESSION_ERRORS:
        return
