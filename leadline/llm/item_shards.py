"""Hash-partition a benchmark of any size into shards whose suffix automata are built on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm import spans
from leadline.llm.suffix_automaton import SuffixAutomaton
from leadline.llm.tasks import (
    columns_of,
    flat_map,
    map_groups,
    map_partitions,
    split_batches,
    rows_of,
    store,
)
from leadline.llm.window_filter import WindowBloomFilter, hash_windows
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup

Splitter = Callable[[str | None], list[bytes]]

# Items with more windows than this are split into overlapping passages to keep shards balanced.
_PASSAGE_WINDOWS = 1000
# Bytes of candidate text one automaton scans per task. A shard with more is replicated across partitions (lanes).
_PARTITION_BYTES = 16 << 20
# Maximum number of tasks that each build a partial Bloom filter, and the size of the stripes used to merge them.
_FILTER_TASKS, _STRIPE_BYTES = 32, 1 << 20


@dataclass(frozen=True)
class ItemShards:
    """A sharded benchmark. ``passages`` has ``shard``, ``item_id``, space-separated ``words`` and window ``hashes``."""

    passages: DataFrame
    words_of: Splitter
    window: int
    count: int

    @classmethod
    def of(
        cls, items: DataFrame, words_of: Splitter, window: int, num_shards: int
    ) -> ItemShards:
        def split_item(item_id: str | None, text: str | None) -> Iterator[tuple]:
            words = words_of(text)
            for start in range(
                0, max(len(words) - window + 1, bool(words)), _PASSAGE_WINDOWS
            ):
                passage = words[start : start + _PASSAGE_WINDOWS + window - 1]
                yield item_id, b" ".join(passage), hash_windows(passage, window).view(
                    np.int64
                )

        passages = flat_map(
            items.select("item_id", "text"),
            split_item,
            "item_id string, words binary, hashes array<bigint>",
        )
        sharded = passages.withColumn(
            "shard", F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards))
        )
        return cls(store(sharded, "item-shards"), words_of, window, num_shards)

    def window_filter(self, size_bytes: int) -> WindowBloomFilter:
        """Build a Bloom filter of all windows. Only the merged filter (``size_bytes``) is collected to the driver."""
        words = self.passages.select("words").repartition(
            min(self.count, _FILTER_TASKS)
        )
        schema = "start bigint, bits binary, lengths array<int>"
        stripes = map_partitions(
            words, partial(_build_filter_stripes, size_bytes, self.window), schema
        )
        bloom_filter = WindowBloomFilter(size_bytes, self.window)
        for start, bits, lengths in map_groups(
            [stripes], "start", _merge_stripes, schema
        ).collect():
            bloom_filter.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
            bloom_filter.lengths.update(lengths)
        return bloom_filter

    def matches(self, candidates: DataFrame) -> DataFrame:
        """Return ``hits`` and ``items`` per ``suspect``, matching its ``text`` against shards with its ``hashes``."""
        shards_by_hash = self.passages.selectExpr(
            "explode(hashes) AS hash", "shard"
        ).groupBy("hash")
        shards_by_hash = Lookup(
            ["hash"], shards_by_hash.agg(F.collect_set("shard").alias("shards"))
        )
        candidate_hashes = candidates.selectExpr(
            "suspect", "octet_length(text) AS size", "explode(hashes) AS hash"
        )
        matched_hashes = inner_join_lookup(
            candidate_hashes, shards_by_hash, spread_by=["suspect"]
        )
        assignments = matched_hashes.selectExpr(
            "suspect", "size", "explode(shards) AS shard"
        )
        assignments = store(assignments.distinct(), "visits")
        partition_counts = assignments.groupBy("shard").agg(
            F.ceil(F.sum("size") / _PARTITION_BYTES).alias("lanes")
        )
        texts = (
            join_lookups(
                assignments, Lookup(["shard"], partition_counts), spread_by=["suspect"]
            )
            .join(candidates, "suspect")
            .selectExpr(
                "array(shard, pmod(xxhash64(suspect), lanes)) AS lane",
                "suspect",
                "text",
            )
        )
        items = (
            self.passages.join(partition_counts, "shard")
            .selectExpr("*", "explode(sequence(0, lanes - 1)) AS number")
            .selectExpr("array(shard, number) AS lane", "item_id", "words")
        )
        schema = f"suspect bigint, hits {spans.SPANS_TYPE}, items array<string>"
        shard_matches = map_groups(
            [items, texts],
            "lane",
            partial(_scan_partition, self.words_of, self.window),
            schema,
        )
        aggregations = (
            F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "items")
        )
        return shard_matches.groupBy("suspect").agg(*aggregations)


def _build_filter_stripes(
    size_bytes: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    bloom_filter = WindowBloomFilter(size_bytes, window)
    for batch in split_batches(batches):
        for words in batch["words"].to_pylist():
            bloom_filter.add(words.split(b" "))
    for start in range(0, size_bytes, _STRIPE_BYTES):
        yield [start], [bloom_filter.bits[start : start + _STRIPE_BYTES].tobytes()], [
            sorted(bloom_filter.lengths)
        ]


def _merge_stripes(copies: pa.Table) -> Sequence:
    bits = np.bitwise_or.reduce(
        [np.frombuffer(stripe, np.uint8) for stripe in copies["bits"].to_pylist()]
    )
    return (
        copies["start"][:1],
        [bits.tobytes()],
        [sorted(set().union(*copies["lengths"].to_pylist()))],
    )


def _scan_partition(
    words_of: Splitter, window: int, items: pa.Table, texts: pa.Table
) -> Sequence:
    automaton = SuffixAutomaton(
        ((item_id, words.split(b" ")) for _, item_id, words in rows_of(items)), window
    )
    matches = (
        (candidate_id, *automaton.find(words_of(text)))
        for _, candidate_id, text in rows_of(texts)
    )
    return columns_of(
        (candidate_id, spans.merged(hits), list(item_ids))
        for candidate_id, hits, item_ids in matches
    )
