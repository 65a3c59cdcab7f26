"""Detect credentials in text, including under any nesting of URL, Unicode and base64 encodings and compression."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark.sql import DataFrame

from leadline.llm.decoding import DecodingLimits, decode_layers
from leadline.llm.spans import Span
from leadline.llm.tasks import make_struct_udf

# Secret patterns: a value assigned to a credential-like name, a cloud access key, a long hexadecimal string.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
MIN_SECRET_LENGTH = 6
# Finding kind for content that exceeds the decoding limits, such as a decompression bomb.
OPAQUE = "opaque"

_KINDS = [*PATTERNS, OPAQUE]
_FINDINGS_SCHEMA = "found array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
# Carry over enough of a block to match secrets that cross into the next. A run of spaces counts as one character.
_CARRYOVER_PATTERN = re.compile(r"(?: ++|.){0,64}+", re.DOTALL)


def find_secrets(
    docs: DataFrame, limits: DecodingLimits = DecodingLimits()
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each ``text``, ordered by start, kind and end.

    Each finding has a ``kind``, ``start`` and ``end`` code point offsets into the original text, and the
    ``encodings`` applied to it, outermost first. Compressed content is scanned in full with bounded memory. Content
    that exceeds ``limits`` is scanned up to the limit and reported as 'opaque', so it is not mistaken for clean.

    Null and empty texts have no findings, and texts are never truncated. Rows are scanned independently, without a
    shuffle, so duplicates are preserved and empty input produces empty output. An existing ``secrets`` column is
    replaced.
    """

    def scan_batch(texts: list[str | None]) -> Iterator[tuple]:
        return ((scan_text_for_secrets(text or "", limits),) for text in texts)

    return docs.withColumn(
        "secrets",
        make_struct_udf(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)("text")[
            "found"
        ],
    )


def scan_text_for_secrets(
    text: str, limits: DecodingLimits = DecodingLimits()
) -> list[tuple[str, int, int, list[str]]]:
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer in decode_layers(text, limits):
        matches = (
            (kind, layer.origin(*span)) for kind, span in _find_matches(layer.blocks())
        )
        for kind, (start, end) in chain(
            matches, [(_KINDS.index(OPAQUE), layer.extent())] * layer.is_beyond(limits)
        ):
            findings.setdefault((start, kind, end), list(layer.encodings))
    return [
        (_KINDS[kind], start, end, encodings)
        for (start, kind, end), encodings in sorted(findings.items())
    ]


def _find_matches(blocks: Iterable[str]) -> Iterator[tuple[int, Span]]:
    """Yield the kind index and span of each match. Spans are block-relative; multi-block layers ignore them."""
    text = ""
    for block in blocks:
        text = (
            re.sub(" +", " ", _CARRYOVER_PATTERN.match(text[::-1])[0])[::-1] + block
            if text
            else block
        )
        for kind, pattern in enumerate(PATTERNS.values()):
            yield from (
                (kind, match.span())
                for match in pattern.finditer(text)
                if len(match[1]) >= MIN_SECRET_LENGTH
            )
