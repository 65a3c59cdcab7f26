from __future__ import annotations

import math
import re
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadline.llm.sharding import ROW_BYTES, assign_shuffled_shards, write_shards
from tests.llm.corpus import documents, sorted_rows, physical_plan

ROWS = [
    *((n, f"text {n}") for n in range(1000)),
    (None, None),
    (1, ""),
    (5, "text 5"),
    (2, "long " * 500_000),
]


def assert_balanced_and_contiguous(rows, shard_count):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(shard_count) for slot in range(sizes[n])
    ]
    assert max(sizes.values()) - min(sizes[n] for n in range(shard_count)) <= 1


def reference_xxhash64(format_codes, *values):
    """Compute Spark's xxhash64 over integers, each packed as 32 ('i') or 64 ('q') bits."""
    state = 42
    for code, value in zip(format_codes, values):
        state = xxh64_intdigest(struct.pack(f"<{code}", value), state)
    return state - (state >> 63 << 64)


def reference_shuffle(ids, seed, bucket_bytes):
    buckets = [
        []
        for _ in range(
            math.ceil(sum(len(str(n)) + ROW_BYTES for n in ids) / bucket_bytes)
        )
    ]
    for n, copies in Counter(ids).items():
        key_hash = reference_xxhash64("iq", seed, n)
        for row_hash in (
            key_hash,
            *(
                reference_xxhash64("qq", key_hash, copy)
                for copy in range(2, copies + 1)
            ),
        ):
            buckets[row_hash % len(buckets)].append((row_hash, n))
    for bucket_id, bucket in enumerate(buckets):
        bucket.sort()
        for i in range(len(bucket)):
            j = reference_xxhash64("iqi", seed, bucket_id, i) % (i + 1)
            bucket[i], bucket[j] = bucket[j], bucket[i]
        yield from (n for _, n in bucket)


@pytest.mark.parametrize("copies", [0, 1, 700])
def test_two_pass_shuffle_matches_reference_for_any_duplicate_count(
    spark, many_tasks, copies
):
    ids = [*range(2000), *[5] * copies]
    sharded = assign_shuffled_shards(
        spark.createDataFrame(ids, "bigint"),
        7,
        seed=3,
        key=["value"],
        bucket_bytes=50_000,
    )
    ordered_rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.value for row in ordered_rows] == list(
        reference_shuffle(ids, 3, 50_000)
    )


def test_slot_assignment_is_unique_and_independent_of_partitioning(spark, many_tasks):
    def collect_assignments(partition_count, seed):
        return (
            assign_shuffled_shards(documents(spark, ROWS, partition_count), 24, seed)
            .select("doc_id", "text", "shard", "slot")
            .collect()
        )

    sharded = collect_assignments(3, seed=0)
    assert_balanced_and_contiguous(sharded, 24)
    assert sorted_rows(row[:2] for row in sharded) == sorted_rows(ROWS)
    assert (
        sorted_rows(sharded)
        == sorted_rows(collect_assignments(1, seed=0))
        != sorted_rows(collect_assignments(3, seed=1))
    )


def test_shuffle_decorrelates_input_order_across_many_bucket_blocks(spark):
    sharded = assign_shuffled_shards(
        spark.range(50_000), 5, key=["id"], bucket_bytes=ROW_BYTES
    )
    assert_balanced_and_contiguous(sharded.collect(), 5)
    assert all(
        abs(value) < 0.02
        for value in sharded.agg(F.corr("id", "slot"), F.corr("id", "shard")).first()
    )
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(sharded))


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    sharded = assign_shuffled_shards(
        documents(spark, ROWS[:1000] + [(0, "copy")] * 1000), 4
    ).collect()
    assert_balanced_and_contiguous(sharded, 4)
    duplicates_per_shard = Counter(row.shard for row in sharded if row.text == "copy")
    assert all(200 < duplicates_per_shard[shard] < 300 for shard in range(4))


def test_shard_files_contain_complete_rows_in_contiguous_slots(spark, tmp_path):
    docs = documents(spark, ROWS).withColumns(
        dict.fromkeys(["slot", "shard"], F.lit("replaced"))
    )
    written = write_shards(
        assign_shuffled_shards(docs, 3, bucket_bytes=200_000), str(tmp_path / "shards")
    )
    shard_columns = ("shard", "slot", "first_slot")
    assert sorted_rows(written.drop(*shard_columns).collect()) == sorted_rows(
        docs.drop(*shard_columns).collect()
    )
    files = list(tmp_path.glob("shards/shard=*/first_slot=*/*.parquet"))
    assert 14 <= len(files) <= 14 + 2
    for file in files:
        slots = pq.read_table(file)["slot"].to_pylist()
        first_slot = int(file.parent.name.removeprefix("first_slot="))
        assert slots == list(range(first_slot, first_slot + len(slots)))


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_and_contiguous(
        assign_shuffled_shards(documents(spark, ROWS[:3]), 24).collect(), 24
    )
    assert (
        write_shards(
            assign_shuffled_shards(documents(spark, []), 24), str(tmp_path / "none")
        ).collect()
        == []
    )
