"""Recursively decode the encoded segments of a text, mapping decoded characters back to their source offsets.

Only decompression makes a layer larger than its source. A decompressed layer, and any layer decoded from it, is cached
only if it fits in one block. Otherwise each pass reruns its decoder chain, trading time for bounded memory.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import accumulate, dropwhile, islice

from leadline.llm import text_streams
from leadline.llm.spans import Span
from leadline.llm.text_streams import (
    COMPRESSION_CODECS,
    FULL_LINE,
    SHORTEST_RUN,
    BlockSource,
)

BLOCK_CHARACTERS = 4 << 20

URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\})"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    # Full-width ASCII forms and zero-width characters.
    r"|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
# Standard or URL-safe alphabet. The shortest secret encodes to 16 characters. MIME and PEM wrap at 60 to 76 columns.
BASE64 = re.compile(
    rf"(?<![\w+/-])[\w+/-]{{{SHORTEST_RUN},}}+(?:(?<=[\w+/-]{{{FULL_LINE}}})\r?\n[\w+/-]++)*+={{0,2}}",
    re.ASCII,
)
_BASE64_LINE = re.compile(r"[^\r\n=]+")

SpanMapper = Callable[[int, int], Span]


@dataclass(frozen=True)
class DecodingLimits:
    """Size and depth limits that guard against decompression bombs and streams that expand recursively.

    Limits apply per stream and per chain of layers, so the rest of the text is still decoded when one is exceeded.
    """

    max_stream_bytes: int = 1 << 30
    max_depth: int = 64


@dataclass(frozen=True)
class DecodedLayer:
    """The original text, or content obtained from it by decoding ``encodings``, outermost first.

    ``origin`` maps a span of the layer to the original text. Offsets cannot be traced through compression, so when
    ``is_inflated`` is set, every span maps to the whole compressed stream. Any other layer is a single block.
    """

    blocks: BlockSource
    origin: SpanMapper
    encodings: tuple[str, ...] = ()
    is_inflated: bool = False

    def head(self) -> str:
        return next(iter(self.blocks()))

    @cached_property
    def size_and_digest(self) -> tuple[int, bytes]:
        size, digest = 0, hashlib.sha256()
        for block in self.blocks():
            size += len(block)
            digest.update(block.encode(errors="surrogatepass"))
        return size, digest.digest()

    def extent(self) -> Span:
        return self.origin(0, self.size_and_digest[0])

    def is_beyond(self, limits: DecodingLimits) -> bool:
        is_too_large = (
            self.is_inflated and self.size_and_digest[0] > limits.max_stream_bytes
        )
        return is_too_large or len(self.encodings) > limits.max_depth

    def child(
        self, chunks: BlockSource, to_parent: SpanMapper, *encoding: str
    ) -> DecodedLayer:
        encodings = self.encodings + encoding
        is_inflated = not COMPRESSION_CODECS.keys().isdisjoint(encodings)

        def iter_blocks() -> Iterator[str]:
            return text_streams.coalesce_blocks(
                chunks(), BLOCK_CHARACTERS if is_inflated else math.inf
            )

        def to_origin(start: int, end: int) -> Span:
            return self.origin(
                *((start, end) if self.is_inflated else to_parent(start, end))
            )

        first_blocks = list(islice(iter_blocks(), 2))
        return DecodedLayer(
            partial(iter, first_blocks) if len(first_blocks) == 1 else iter_blocks,
            to_origin,
            encodings,
            is_inflated,
        )


def decode_layers(
    text: str, limits: DecodingLimits = DecodingLimits()
) -> Iterator[DecodedLayer]:
    """Yield the text and every layer that can be recursively decoded from it.

    Layers are deduplicated by source span and content, which breaks cycles. A layer is revisited only when reached
    at a shallower depth, since the depth limit may have cut the earlier visit short.
    """
    stack = [
        iter([DecodedLayer(partial(iter, [text]), lambda start, end: (start, end))])
    ]
    min_depths = {}
    while stack:
        layer = next(stack[-1], None)
        if layer is None:
            stack.pop()
        elif layer.size_and_digest[0]:
            layer_key = (layer.extent(), layer.size_and_digest)
            depth = len(layer.encodings)
            if depth < min_depths.get(layer_key, math.inf):
                min_depths[layer_key] = depth
                yield layer
                if depth <= limits.max_depth:
                    stack.append(_unwrap(layer, limits))


def _unwrap(layer: DecodedLayer, limits: DecodingLimits) -> Iterator[DecodedLayer]:
    yield from _decompress_layer(layer, limits.max_stream_bytes)
    for _, run in _parts(layer, BASE64):
        # The match may include a leading path or prefix, so try all four alignments unless it is a plain word.
        is_word = all(block.isalpha() and block[1:].islower() for block in run.blocks())
        yield from (
            _decode_base64(run, offset) for offset in range(1 if is_word else 4)
        )
        # After a line whose length is not a multiple of four, each line may be a separate base64 message.
        unaligned_lines = dropwhile(
            lambda line: line[0] % 4 == 0, _parts(run, _BASE64_LINE)
        )
        yield from (
            _decode_base64(line, 0) for _, line in islice(unaligned_lines, 1, None)
        )
    yield from _decode_escapes(
        layer, "url", URL_ESCAPE, lambda escape: chr(int(escape[0][1:], 16))
    )
    yield from _decode_escapes(layer, "unicode", UNICODE_ESCAPE, plain_character)


def _parts(
    layer: DecodedLayer, pattern: re.Pattern
) -> Iterator[tuple[int, DecodedLayer]]:
    """Yield the length and a child layer for each match of ``pattern``."""
    for start, end, text in text_streams.find_base64_runs(
        layer.blocks, pattern, BLOCK_CHARACTERS
    ):
        yield end - start, layer.child(text, partial(_shift_span, start))


def _shift_span(shift: int, start: int, end: int) -> Span:
    return start + shift, end + shift


def plain_character(found: re.Match) -> str:
    escape = found[0]
    if escape[0] == "\\":
        return chr(int(escape[2:].strip("{}"), 16))
    if escape[0] == "&":
        return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _decode_escapes(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> Iterator[DecodedLayer]:
    """Unescape the whole layer if it contains any escapes, since a secret may be only partly escaped."""

    @cache
    def build_offset_table() -> tuple[list[int], list[int]]:
        """Return breakpoints in the decoded text and the shift to parent offsets that applies from each one."""
        breakpoints, shifts = [0], [0]
        for escape in pattern.finditer(layer.head()):
            shifts.append(shifts[-1] + len(escape[0]) - len(decode(escape)))
            breakpoints.append(escape.end() - shifts[-1])
        return breakpoints, shifts

    def to_parent(start: int, end: int) -> Span:
        breakpoints, shifts = build_offset_table()
        return (
            start + shifts[bisect_right(breakpoints, start) - 1],
            end + shifts[bisect_right(breakpoints, end) - 1],
        )

    def iter_chunks() -> Iterator[str]:
        return text_streams.split_at_escape_boundaries(layer.blocks())

    if any(map(pattern.search, iter_chunks())):
        yield layer.child(
            lambda: (pattern.sub(decode, chunk) for chunk in iter_chunks()),
            to_parent,
            encoding,
        )


def _decode_base64(run: DecodedLayer, skipped: int) -> DecodedLayer:
    @cache
    def build_offset_table() -> tuple[list[int], list[int]]:
        """Return each line's character offset and base64 digit offset. The latter list ends with the digit count."""
        lines = list(_BASE64_LINE.finditer(run.head()))
        return [line.start() for line in lines], list(
            accumulate((len(line[0]) for line in lines), initial=-skipped)
        )

    def locate_digit(digit_index: int) -> int:
        line_starts, digit_offsets = build_offset_table()
        line_index = bisect_right(digit_offsets, digit_index) - 1
        return line_starts[line_index] + digit_index - digit_offsets[line_index]

    def to_parent(start: int, end: int) -> Span:
        is_last = end == 3 * build_offset_table()[1][-1] // 4
        return locate_digit(4 * start // 3), (
            len(run.head()) if is_last else locate_digit((4 * end - 1) // 3) + 1
        )

    return run.child(
        lambda: text_streams.decode_base64_blocks(run.blocks(), skipped),
        to_parent,
        "base64",
    )


def _decompress_layer(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    head = layer.head()
    codec = next(
        (
            name
            for name, (magic, _) in COMPRESSION_CODECS.items()
            if head.startswith(magic)
        ),
        None,
    )
    if codec:
        full_span = 0, layer.size_and_digest[0]
        yield layer.child(
            lambda: text_streams.inflated(layer.blocks(), codec, max_bytes),
            lambda *_: full_span,
            codec,
        )
