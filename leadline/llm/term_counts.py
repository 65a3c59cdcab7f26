"""Exact term counts per language and group, keyed by fixed-width digests instead of term strings.

Each task computes partial counts without a shuffle, and the per-group counts are then shuffled as numeric columns
only. A separate aggregation detects hash collisions by comparing the minimum and maximum term of each digest:
if they differ, each term is assigned its own key. The same aggregation builds the lexicon, which reports use to
look up the few terms they display.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.tasks import map_partitions, split_batches, store
from leadline.llm.tokens import texts_to_buffers, texts_from_buffers
from leadline.sources.scratch import release

TERM_KEY = ["lang_key", "digest"]
DIGEST_BITS = 63

# Bytes of text counted per batch. Counting uses about ten times this much memory.
_COUNT_BATCH_BYTES = 16 << 20
_PARTIAL_COUNTS_SCHEMA = "lang_key bigint, term string, documents bigint, total bigint, groups array<bigint>, counts array<bigint>"
# A term is a run of ASCII letters and non-ASCII characters. All other bytes map to 0.
_TERM_BYTE_MAP = np.frombuffer(
    bytes(n if n > 127 or chr(n).isalpha() else 0 for n in range(256)).lower(), np.uint8
)


class TermCounts(NamedTuple):
    """Two materialized tables keyed by ``TERM_KEY``. In both, ``total`` is the term's count in its language.

    ``lexicon``  ``term`` and ``total``
    ``cells``    ``group_key``, ``count`` and ``total``, for each group containing the term
    """

    lexicon: DataFrame
    cells: DataFrame


def count_terms(
    texts: DataFrame, min_documents: int, digest_bits: int = DIGEST_BITS
) -> TermCounts:
    """Count the terms that appear in at least ``min_documents`` documents of their language.

    ``texts`` must have the columns ``lang_key``, ``group_key`` and ``text``.
    """
    if not 1 <= digest_bits <= DIGEST_BITS:
        raise ValueError(f"a digest has 1 to {DIGEST_BITS} bits")
    checkpoint_df = store(
        map_partitions(
            texts.select("lang_key", "group_key", "text"),
            _compute_partial_counts,
            _PARTIAL_COUNTS_SCHEMA,
        ),
        "tallies",
    )
    partial_counts = checkpoint_df.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("documents", "total")]
    term_aggs = [
        F.min("term").alias("term"),
        (F.min("term") < F.max("term")).alias("collides"),
    ]
    # Safe to filter before resolving collisions: if a digest is below the threshold, so are all of its terms.
    is_frequent = F.col("documents") >= min_documents
    digests = store(
        partial_counts.groupBy(*TERM_KEY).agg(*term_aggs, *sum_aggs).where(is_frequent),
        "lexicon",
    )

    lexicon = digests.where("NOT collides").drop("collides")
    collisions = digests.where("collides").select(*TERM_KEY)
    if not collisions.isEmpty():
        colliding_counts = partial_counts.join(
            store(collisions, "collisions"), TERM_KEY, "left_semi"
        ).drop("digest")
        resolved_terms = (
            colliding_counts.groupBy("lang_key", "term")
            .agg(*sum_aggs)
            .where(is_frequent)
        )
        # Digests are non-negative, so negative surrogate keys cannot collide with them.
        resolved_terms = store(
            resolved_terms.withColumn("digest", -1 - F.monotonically_increasing_id()),
            "split-terms",
        )
        lexicon = lexicon.unionByName(resolved_terms)
        partial_counts = partial_counts.unionByName(
            colliding_counts.join(
                resolved_terms.select(*TERM_KEY, "term"), ["lang_key", "term"]
            )
        )

    exploded_counts = partial_counts.selectExpr(
        *TERM_KEY, "inline(arrays_zip(groups, counts)) AS (group_key, count)"
    )
    group_counts = exploded_counts.groupBy(*TERM_KEY, "group_key").agg(
        F.sum("count").alias("count")
    )
    group_counts = store(
        group_counts.join(lexicon.select(*TERM_KEY, "total"), TERM_KEY), "term-counts"
    )
    release(checkpoint_df)
    return TermCounts(lexicon.drop("documents"), group_counts)


def _compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield the document frequency, total count and per-group counts for each batch, language and term."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        batch = batch.sort_by([("lang_key", "ascending"), ("group_key", "ascending")])
        terms, row_indices = _extract_terms(batch["text"])
        if not len(terms):
            continue
        term_ids, sorted_rows = np.divmod(
            np.sort(terms.indices.to_numpy() * np.int64(len(batch)) + row_indices),
            len(batch),
        )
        lang_keys, group_keys = (
            batch["lang_key"].to_numpy()[sorted_rows],
            batch["group_key"].to_numpy()[sorted_rows],
        )
        term_bounds, group_bounds, doc_bounds = (
            _find_run_boundaries(term_ids, keys)
            for keys in (lang_keys, group_keys, sorted_rows)
        )
        offsets = group_bounds.searchsorted(term_bounds).astype(np.int32)
        yield (
            lang_keys[term_bounds[:-1]],
            terms.dictionary.take(term_ids[term_bounds[:-1]]).cast(pa.string()),
            np.diff(doc_bounds.searchsorted(term_bounds)),
            np.diff(term_bounds),
            pa.ListArray.from_arrays(offsets, group_keys[group_bounds[:-1]]),
            pa.ListArray.from_arrays(offsets, np.diff(group_bounds)),
        )


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all term occurrences, dictionary-encoded, and the row index of each."""
    data, offsets = texts_to_buffers(texts.fill_null(""))
    # Insert a 0 delimiter before each text and after the last so terms cannot span texts.
    normalized = np.insert(_TERM_BYTE_MAP[data], offsets, 0)
    is_letter = normalized > 0
    starts, ends = np.flatnonzero(is_letter[1:] != is_letter[:-1]).reshape(-1, 2).T
    terms = texts_from_buffers(
        normalized[is_letter], np.r_[0, (ends - starts).cumsum()]
    )
    terms_per_text = np.diff(starts.searchsorted(offsets + np.arange(len(offsets))))
    return terms.dictionary_encode(), np.repeat(np.arange(len(texts)), terms_per_text)


def _find_run_boundaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal pairs, followed by the end index of the last run."""
    return np.flatnonzero(
        np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]), True]
    )
