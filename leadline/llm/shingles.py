"""Build word shingle sets, pruned to what a similarity join needs.

A shingle unique to one text contributes to that text's set size but to no intersection. All shingles in
the corpus are therefore counted, and each text keeps only its shared ones, rarest first. Counts are shuffled
as packed arrays: each chunk of texts emits each of its shingles once to a hash bucket, which reports
back the shared ones. A shingle that occurs in every text thus costs only one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadline.llm.tasks import (
    columns_of,
    map_groups,
    map_partitions,
    split_batches,
    rows_of,
    store,
)

# Target bytes of text per chunk. Each bucket receives about four chunks' worth of shingles.
CHUNK_BYTES = 4 << 20
_CHUNKS_PER_BUCKET = 4

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HALF_WORD_BITS = np.uint64(32)


def text_digest() -> Column:
    """Return the SHA-256 of the ``text`` column, used to detect exact duplicates. Null text is treated as empty."""
    return F.expr("unhex(sha2(coalesce(text, ''), 256))")


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. Fewer words form a single shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(width, len(words))):
        shingles = (
            shingles ^ word_hashes[offset : offset + num_shingles]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> _HALF_WORD_BITS
    shingles.sort()
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


def find_shared_shingles(
    docs: DataFrame, width: int, percent: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Materialise one row per distinct text, with ``digest``, ``text_id``, ``size``, ``shared`` and ``min_hash``.

    ``shared`` packs the shingles that may also occur in other texts, in a globally consistent order. It is null
    when they make up less than ``percent`` of the set, because such a text cannot be similar to any other.
    """
    distinct_texts = docs.selectExpr("coalesce(text, '') AS text").distinct()
    texts_with_ids = distinct_texts.select(
        text_digest(), F.monotonically_increasing_id(), F.col("text").cast("binary")
    )
    texts = map_partitions(
        texts_with_ids.toDF("digest", "text_id", "text"),
        partial(_assign_chunk_ids, chunk_bytes),
        "digest binary, text_id bigint, text binary, chunk bigint",
    )
    texts = store(texts, "texts")
    buckets = texts.select("chunk").distinct().count() // _CHUNKS_PER_BUCKET + 1
    partial_counts = map_partitions(
        texts.select("chunk", "text"),
        partial(_emit_partial_counts, width, buckets),
        "chunk bigint, bucket bigint, tags binary, counts binary",
    )
    repeated_tags = map_groups(
        [partial_counts],
        "bucket",
        _find_repeated_tags,
        "chunk bigint, bucket bigint, tags binary, levels binary",
    )
    shingle_sets = map_groups(
        [texts, repeated_tags],
        "chunk",
        partial(_filter_shared_shingles, width, buckets, percent),
        "digest binary, text_id bigint, size bigint, shared binary, min_hash bigint",
    )
    return store(shingle_sets, "shingles")


def _assign_chunk_ids(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Group consecutive texts into chunks of about ``chunk_bytes``, each identified by its first text's id."""
    chunk_id, remaining_bytes = None, 0
    for batch in split_batches(batches):
        chunk_ids = []
        for text_id, size in zip(
            batch["text_id"].to_pylist(), pc.binary_length(batch["text"]).to_pylist()
        ):
            if remaining_bytes <= 0:
                chunk_id, remaining_bytes = text_id, chunk_bytes
            remaining_bytes -= size
            chunk_ids.append(chunk_id)
        yield *batch.columns, chunk_ids


def _compute_counter_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket in the high 32 bits and a tag in the low 32 bits.

    Key collisions overestimate shingle frequencies, which adds work but never drops a similar pair.
    """
    return (
        (shingles >> _HALF_WORD_BITS) * np.uint64(buckets)
        >> _HALF_WORD_BITS
        << _HALF_WORD_BITS
    ) | shingles.astype(np.uint32)


def _emit_partial_counts(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    rows = (row for batch in split_batches(batches) for row in rows_of(batch))
    for chunk_id, texts in groupby(rows, itemgetter(0)):
        shingles = np.concatenate([hash_shingles(text, width) for _, text in texts])
        counter_keys, counts = np.unique(
            _compute_counter_keys(shingles, buckets), return_counts=True
        )
        bucket_ids, sizes = np.unique(
            counter_keys >> _HALF_WORD_BITS, return_counts=True
        )
        tags, counts = counter_keys.astype(np.uint32), counts.clip(max=255).astype(
            np.uint8
        )
        yield columns_of(
            (
                chunk_id,
                bucket,
                tags[end - size : end].tobytes(),
                counts[end - size : end].tobytes(),
            )
            for bucket, size, end in zip(
                bucket_ids.tolist(), sizes.tolist(), sizes.cumsum().tolist()
            )
        )


def _find_repeated_tags(bucket: pa.Table) -> Sequence:
    """Return each chunk's tags that occur at least twice in the corpus, with the log2 of their counts."""
    tags = np.frombuffer(b"".join(bucket["tags"].to_pylist()), np.uint32)
    counts = np.frombuffer(b"".join(bucket["counts"].to_pylist()), np.uint8)
    _, tag_indices = np.unique(tags, return_inverse=True)
    log_counts = np.log2(np.bincount(tag_indices, counts)).astype(np.uint8)[tag_indices]
    chunk_ends = pc.binary_length(bucket["counts"]).to_numpy().cumsum()[:-1]
    per_chunk = list(zip(np.split(tags, chunk_ends), np.split(log_counts, chunk_ends)))
    shared_tags = [
        chunk_tags[log_count > 0].tobytes() for chunk_tags, log_count in per_chunk
    ]
    return (
        bucket["chunk"],
        bucket["bucket"],
        shared_tags,
        [log_count[log_count > 0].tobytes() for _, log_count in per_chunk],
    )


def _filter_shared_shingles(
    width: int, buckets: int, percent: int, texts: pa.Table, replies: pa.Table
) -> Sequence:
    # Append a sentinel larger than any real key so that searchsorted always returns a valid index.
    counter_keys = [
        np.uint64(bucket) << _HALF_WORD_BITS | np.frombuffer(tags, np.uint32)
        for _, bucket, tags, _ in rows_of(replies)
    ]
    counter_keys = np.concatenate(
        [*counter_keys, np.array([np.iinfo(np.uint64).max], np.uint64)]
    )
    order = counter_keys.argsort(kind="stable")
    log_counts = np.frombuffer(
        b"".join([*replies["levels"].to_pylist(), b"\0"]), np.uint8
    )
    counter_keys, log_counts = counter_keys[order], log_counts[order]

    def prune_shingles(digest: bytes, text_id: int, text: bytes, _chunk: int) -> tuple:
        shingles = hash_shingles(text, width)
        shingle_keys = _compute_counter_keys(shingles, buckets)
        indices = counter_keys.searchsorted(shingle_keys)
        is_shared = counter_keys[indices] == shingle_keys
        shared = shingles[is_shared].view(np.int64)
        if not len(shared) or 100 * len(shared) < percent * len(shingles):
            return digest, text_id, len(shingles), None, None
        rarest_first = shared[log_counts[indices[is_shared]].argsort(kind="stable")]
        return digest, text_id, len(shingles), rarest_first.tobytes(), int(shared[0])

    return columns_of(prune_shingles(*row) for row in rows_of(texts))
