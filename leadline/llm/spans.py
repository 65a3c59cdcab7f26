"""Utilities for half-open ranges of offsets in a text."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def split_around_spans(data: bytes, spans: list[Span]) -> list[bytes]:
    """Return the parts of ``data`` before, between and after the spans, which must be sorted and non-overlapping."""
    boundaries = [0, *(position for span in spans for position in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def spans_from_structs(structs: list[dict] | None) -> list[Span]:
    return [(struct["start"], struct["end"]) for struct in structs or []]
