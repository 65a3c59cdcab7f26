"""Remove every long substring that occurs more than once in a corpus, using a suffix array.

A full suffix array would be many times the size of the corpus. This one is sparse, but the result is still exact.
It indexes only the suffixes at ``anchors``, and every window of ``min_bytes`` contains an anchor.

1. A window cannot repeat if the bytes at its anchor occur at no other anchor. The remaining windows form segments.
   Identical segments, and identical spans within a text, are indexed once; their hashes already prove they repeat.
2. The difference-cover algorithm sorts the suffixes of the segments.
3. Adjacent suffixes are compared byte by byte, forwards and backwards from their anchors.
4. A window that matches a neighbour after the anchor but not before it may still have a non-adjacent
   duplicate. These few cases are resolved with 128-bit fingerprints.

The same sort order also supports a shorter length, so repeats that are too short to remove are still reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from leadline.llm import spans
from leadline.llm.anchors import AnchorScheme
from leadline.llm.slices import numbered
from leadline.llm.suffix_array import SUFFIX_KEY, rank_suffixes
from leadline.llm.tasks import columns_of, flat_map, map_groups, rows_of, store
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup
from leadline.operators.stacking import union_by_name
from leadline.sources.scratch import release

# Number of adjacent suffixes a task compares at once, which bounds its memory usage.
SUFFIXES_PER_BLOCK = 4096

# Minimum length of a reported repeat. This is less than fifty words of ordinary prose.
REPORTED_BYTES = 256

# Ids may be null or duplicated, so documents are keyed by a 128-bit hash of id and text.
_DOCUMENT_KEY = ("key_a", "key_b")
# A byte range covered by repeated substrings of the given ``length``.
_RANGE_COLUMNS = ("start", "end", "length")
_HASH_SCHEMA = "key_a bigint, key_b bigint, hashes array<bigint>"
_SYMBOL_SCHEMA = "sequence bigint, position int, symbol binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    reported_bytes: int | None = None,
    suffixes_per_block: int = SUFFIXES_PER_BLOCK,
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a substring of ``min_bytes`` that also occurs elsewhere.

    Returns, per input row, ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte ranges) and ``kept`` (the remaining
    UTF-8 bytes; a removal may split a character). All occurrences are removed, including overlapping ones and those
    within a single text. Matches never cross texts. ``repeated`` holds the ranges that the same rule finds for
    ``reported_bytes``, which may be as low as just over half of ``min_bytes``; these are only reported.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Very long texts are indexed in
    full, using memory proportional to their length. Ids may be null or duplicated; duplicate rows count as repeats
    of each other. Other columns are ignored, and empty input produces empty output.
    """
    shape = AnchorScheme(min_bytes, reported_bytes or min_bytes)
    texts = docs.selectExpr(
        "doc_id", "CAST(coalesce(text, '') AS binary) AS data"
    ).selectExpr(
        "*", "xxhash64(0, doc_id, data) AS key_a", "xxhash64(1, doc_id, data) AS key_b"
    )
    segments = _find_candidate_segments(texts, shape)
    distinct_segments = _deduplicate_segments(
        segments.where("digest IS NOT NULL"), shape
    )
    symbols = store(
        flat_map(
            distinct_segments.select("sequence", "data"), shape.symbols, _SYMBOL_SCHEMA
        ),
        "symbols",
    )
    ranks = rank_suffixes(symbols, distinct_segments.select("sequence", "depth"))
    release(symbols)
    duplicate_lookup = Lookup(
        ["digest"], distinct_segments.where("copies > 1").select("digest")
    )
    segment_ranges = segments.select(*_DOCUMENT_KEY, *_RANGE_COLUMNS, "digest")
    repeated_ranges = union_by_name(
        [
            _find_repeated_ranges(distinct_segments, ranks, shape, suffixes_per_block),
            inner_join_lookup(
                segment_ranges, duplicate_lookup, spread_by=_DOCUMENT_KEY
            ),
            segment_ranges.where("digest IS NULL"),
        ]
    )
    ranges_by_doc = repeated_ranges.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*_RANGE_COLUMNS)).alias("found")
    )
    texts_with_ranges = _join_by_document(texts, ranges_by_doc).select(
        "doc_id", "data", "found"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, removed {spans.SPANS_TYPE}, kept binary, repeated {spans.SPANS_TYPE}"
    return flat_map(texts_with_ranges, partial(_remove_spans, min_bytes), schema)


def _join_by_document(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return join_lookups(
        texts, Lookup(_DOCUMENT_KEY, lookup_df), spread_by=_DOCUMENT_KEY
    )


def _find_candidate_segments(texts: DataFrame, shape: AnchorScheme) -> DataFrame:
    """Return the segments that may contain a repeated window. Those with null ``data`` are confirmed repeats."""

    def hash_anchors(key_a: int, key_b: int, data: bytes) -> Iterator[tuple]:
        size = shape.sure_bytes
        yield key_a, key_b, [
            xxh3_64_intdigest(data[pos : pos + size]) >> 1
            for pos, _, _ in shape.served(data)
        ]

    anchor_hashes = flat_map(
        texts.select(*_DOCUMENT_KEY, "data"), hash_anchors, _HASH_SCHEMA
    )
    anchor_columns = (*_DOCUMENT_KEY, "anchors", "number")
    # Build a per-document bitmap of the anchors whose bytes occur at no other anchor.
    unique_anchors = (
        anchor_hashes.selectExpr(*_DOCUMENT_KEY, "size(hashes) AS anchors", "hashes")
        .selectExpr(*_DOCUMENT_KEY, "anchors", "posexplode(hashes) AS (number, hash)")
        .groupBy("hash")
        .agg(
            F.count("*").alias("occurrences"),
            *(F.min(name).alias(name) for name in anchor_columns),
        )
        .where("occurrences = 1")
        .groupBy(*_DOCUMENT_KEY, "anchors", F.expr("number DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, number % 64)) AS bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("word", "bits")).alias("unique"),
            F.expr("sum(bit_count(bits)) = max(anchors) AS all_unique"),
        )
    )
    candidates = _join_by_document(texts, unique_anchors).where(
        f"length(data) >= {shape.shortest} AND NOT all_unique <=> true"
    )
    segments = flat_map(
        candidates.select(*_DOCUMENT_KEY, "data", "unique.word", "unique.bits"),
        partial(_extract_document_segments, shape),
        "key_a bigint, key_b bigint, start bigint, end bigint, length bigint, data binary",
    )
    return store(
        segments.withColumn("digest", F.unhex(F.sha2("data", 256))), "segments"
    )


def _deduplicate_segments(segments: DataFrame, shape: AnchorScheme) -> DataFrame:
    """Deduplicate segments by digest, counting their ``copies`` and the anchors ``serving`` a window."""

    def add_segment_stats(*segment: object) -> Iterator[tuple]:
        yield *segment, shape.depth(segment[-1]), len(shape.served(segment[-1]))

    representative = F.first(F.struct(*_DOCUMENT_KEY, "start", "data")).alias("segment")
    distinct_segments = segments.groupBy("digest").agg(
        F.count("*").alias("copies"), representative
    )
    segments_with_stats = flat_map(
        distinct_segments.select("digest", "copies", "segment.*"),
        add_segment_stats,
        "digest binary, copies bigint, key_a bigint, key_b bigint, start bigint, data binary, depth int, serving int",
    )
    return store(
        segments_with_stats.withColumn("sequence", F.monotonically_increasing_id()),
        "sequences",
    )


def _extract_document_segments(
    shape: AnchorScheme, key_a: int, key_b: int, data: bytes, words: list, bits: list
) -> Iterator[tuple]:
    """Yield a document's segments. Identical spans are indexed only once, to keep periodic texts small."""
    bitmap = dict(zip(words or (), bits or ()))
    first_seen = {}
    repeated_spans = set()
    for anchor_index, (_, first, last) in enumerate(shape.served(data)):
        if not bitmap.get(anchor_index >> 6, 0) >> (anchor_index & 63) & 1:
            span = (first, min(last + shape.window, len(data)))
            first_span = first_seen.setdefault(data[first : last + shape.window], span)
            if first_span != span:
                repeated_spans.update((first_span, span))
    for length in shape.lengths:
        for start, end in spans.merged(
            span for span in repeated_spans if span[1] - span[0] >= length
        ):
            yield key_a, key_b, start, end, length, None
    for start, end in spans.merged(first_seen.values()):
        yield key_a, key_b, start, end, end - start, data[start:end]


def _find_repeated_ranges(
    segments: DataFrame, ranks: DataFrame, shape: AnchorScheme, block_size: int
) -> DataFrame:
    """Return the byte ranges of repeated windows."""

    def extract_contexts(
        key_a: int, key_b: int, start: int, data: bytes, sort_positions: list[int]
    ) -> Iterator[tuple]:
        for sort_position, (anchor, first, last) in zip(
            sort_positions, shape.served(data)
        ):
            context = data[first : anchor + shape.window]
            yield sort_position, key_a, key_b, start + anchor, anchor - last, anchor - first, context

    anchor_ranks = ranks.join(segments.select("sequence", "serving"), "sequence").where(
        "position < serving"
    )
    sort_positions = (
        numbered(store(anchor_ranks.drop("serving"), "ranks"), "rank", *SUFFIX_KEY)
        .groupBy("sequence")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "place")))["place"].alias(
                "places"
            )
        )
    )
    suffixes = flat_map(
        segments.join(sort_positions, "sequence").select(
            *_DOCUMENT_KEY, "start", "data", "places"
        ),
        extract_contexts,
        "place bigint, key_a bigint, key_b bigint, anchor bigint, nearest bigint, farthest bigint, around binary",
    )
    # Consecutive blocks overlap by one suffix so that every adjacent pair is compared.
    block = F.expr(
        f"explode(sequence((place - 1) DIV {block_size}, place DIV {block_size}))"
    )
    matches = map_groups(
        [suffixes.withColumn("block", block)],
        "block",
        partial(_compare_neighbours, shape),
        "key_a bigint, key_b bigint, start bigint, end bigint, length bigint, place bigint, fingerprint binary",
    )
    matches = store(matches, "matches")
    unresolved = matches.where("fingerprint IS NOT NULL")
    duplicates = (
        unresolved.groupBy("fingerprint")
        .agg((F.min("place") < F.max("place")).alias("has_twin"))
        .where("has_twin")
    )
    confirmed = inner_join_lookup(
        unresolved, Lookup(["fingerprint"], duplicates), spread_by=["place"]
    ).drop("has_twin")
    return (
        matches.where("fingerprint IS NULL")
        .unionByName(confirmed)
        .select(*_DOCUMENT_KEY, *_RANGE_COLUMNS)
    )


def _compare_neighbours(shape: AnchorScheme, block: pa.Table) -> Sequence:
    """Return the repeated ranges around each anchor, plus fingerprinted windows that may match in another block."""
    block = block.drop_columns("block").sort_by("place")
    rows = list(rows_of(block))
    anchors, min_offsets, max_offsets = (
        block[name].to_numpy() for name in ("anchor", "nearest", "farthest")
    )
    common_before, common_after = _count_common_bytes(
        shape, [row[-1] for row in rows], max_offsets
    )

    results = []
    prev_starts = anchors
    prev_ends = anchors
    for length in shape.lengths:
        run_ids = np.r_[0, np.cumsum(common_after <= length - shape.reach)]
        low, high, first_unresolved = _find_shared_anchor_offsets(
            length, min_offsets, max_offsets, common_before, common_after
        )
        results += _resolve_matches_within_block(
            length, rows, run_ids, first_unresolved, low, high
        )
        starts, ends = np.where(
            low <= high, [anchors - high, anchors - low + length], anchors
        )
        extended_rows = np.flatnonzero((starts < prev_starts) | (ends > prev_ends))
        for row, start, end in zip(
            extended_rows.tolist(),
            starts[extended_rows].tolist(),
            ends[extended_rows].tolist(),
        ):
            results.append((*rows[row][1:3], start, end, length, None, None))
        prev_starts, prev_ends = starts, ends
    return columns_of(results)


def _find_shared_anchor_offsets(
    length: int,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    common_before: np.ndarray,
    common_after: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows shared with an adjacent suffix, identified by the offset from window start to anchor.

    Returns the lowest and highest matching offsets, and the first unresolved offset (-1 if there is none).
    """
    low = np.full(len(min_offsets), length)
    high = np.full(len(min_offsets), -1)
    first_unresolved = max_offsets + 1
    for side in (slice(None, -1), slice(1, None)):
        lower_bound = np.maximum(min_offsets[side], length - common_after)
        low[side] = np.where(
            lower_bound <= common_before, np.minimum(low[side], lower_bound), low[side]
        )
        high[side] = np.where(
            lower_bound <= common_before,
            np.maximum(high[side], common_before),
            high[side],
        )
        first_unresolved[side] = np.minimum(
            first_unresolved[side], np.maximum(lower_bound, common_before + 1)
        )
    return low, high, np.where(first_unresolved <= max_offsets, first_unresolved, -1)


def _resolve_matches_within_block(
    length: int,
    rows: list[tuple],
    run_ids: np.ndarray,
    first_unresolved: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[tuple]:
    """Extend ``low`` and ``high`` in place to cover duplicate windows in each run of suffixes with a common prefix.

    Yields the unresolved windows of runs that may continue into an adjacent block.
    """
    in_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
    first_seen = {}
    for row in np.flatnonzero(
        (first_unresolved >= 0)
        & (in_boundary_run | (np.bincount(run_ids)[run_ids] > 2))
    ).tolist():
        sort_position, key_a, key_b, anchor, _, max_offset, context = rows[row]
        matched_offsets = []
        for offset in range(first_unresolved[row], max_offset + 1):
            fingerprint = xxh3_128_digest(
                context[max_offset - offset : max_offset - offset + length]
            )
            first_row = first_seen.setdefault(fingerprint, row)
            if first_row == row:
                if in_boundary_run[row]:
                    yield key_a, key_b, anchor - offset, anchor - offset + length, length, sort_position, fingerprint
                continue
            matched_offsets.append(offset)
            if first_row is not None:
                low[first_row], high[first_row], first_seen[fingerprint] = (
                    min(low[first_row], offset),
                    max(high[first_row], offset),
                    None,
                )
        if matched_offsets:
            low[row], high[row] = min(low[row], matched_offsets[0]), max(
                high[row], matched_offsets[-1]
            )


def _count_common_bytes(
    shape: AnchorScheme, contexts: list[bytes], offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the bytes each suffix shares with the next, backwards and forwards from their anchors."""
    width = shape.reach + shape.window + 1
    aligned = (
        bytes(shape.reach - offset) + context
        for context, offset in zip(contexts, offsets.tolist())
    )
    matrix = np.frombuffer(
        b"".join(row.ljust(width, b"\0") for row in aligned), np.uint8
    ).reshape(-1, width)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, [0, -1]] = True
    tail_lengths = np.array([len(context) for context in contexts]) - offsets
    common_before = np.minimum.reduce(
        [mismatches[:, shape.reach - 1 :: -1].argmax(axis=1), offsets[1:], offsets[:-1]]
    )
    common_after = np.minimum.reduce(
        [
            mismatches[:, shape.reach :].argmax(axis=1),
            tail_lengths[1:],
            tail_lengths[:-1],
        ]
    )
    return common_before, common_after


def _remove_spans(
    min_bytes: int, doc_id: object, data: bytes, found: list[dict] | None
) -> Iterator[tuple]:
    removed = spans.merged(
        spans.spans_from_structs(
            [entry for entry in found or () if entry["length"] >= min_bytes]
        )
    )
    yield doc_id, len(data), removed, b"".join(
        spans.split_around_spans(data, removed)
    ), spans.merged(spans.spans_from_structs(found))
