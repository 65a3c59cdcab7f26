"""Shuffle a table into shards with equal row counts, using a two-pass external shuffle in Spark SQL.

The first pass distributes rows by a seeded hash into buckets that fit in a task's memory. The second runs a
Fisher-Yates shuffle within each bucket. The concatenated buckets form a uniform random permutation (Sanders,
"Random Permutations on Distributed, External and Hierarchical Memory", 1998), which is split into shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.tasks import store
from leadline.operators.lookups import Lookup, join_lookups
from leadline.operators.sequences import with_sequence_columns, assign_range_slices

# Target average bucket size, and the memory overhead per row excluding its key.
BUCKET_BYTES = 16 << 20
ROW_BYTES = 128

_BUCKETS_PER_BLOCK = 16_384


def assign_shuffled_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns. Shard sizes differ by at most one row.

    Also adds ``first_slot``, the slot where the row's bucket starts in that shard. Existing columns with these names
    are replaced. The result is determined by the seed and the ``key`` columns, regardless of input partitioning.
    Row size is estimated from the key's byte length, which is unrestricted. Nulls are treated as ordinary values, and
    duplicate rows are shuffled independently. With fewer rows than shards, or no rows, the extra shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in key
        ),
        F.lit(ROW_BYTES),
    )
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), *key).alias("draw"),
        row_size.alias("size"),
    )
    hash_stats = store(
        hashed_df.groupBy("draw").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        ),
        "draws",
    )
    num_rows, total_size, num_keys = (
        n or 1
        for n in hash_stats.agg(F.sum("copies"), F.sum("size"), F.count("*")).first()
    )
    if num_keys < num_rows:
        hashed_df, hash_stats = _rehash_duplicate_keys(
            hashed_df.drop("size"), hash_stats
        )

    bucket = F.pmod("draw", F.lit(math.ceil(total_size / bucket_bytes))).alias("bucket")
    buckets = store(_compute_bucket_offsets(hash_stats.select(bucket)), "buckets")
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    )
    bucketed_df = hashed_df.select("row", "draw", bucket).withColumn(
        "arrival", index_in_bucket
    )
    # The permutations grow with the table, so force a sort-merge join even when they are small enough to broadcast.
    sharded_df = bucketed_df.join(
        add_fisher_yates_permutation(buckets, seed).hint("merge"), "bucket"
    ).selectExpr(
        "row",
        f"(start + places[arrival]) * {num_shards} DIV {num_rows} AS shard",
        f"(shard * {num_rows} + {num_shards - 1}) DIV {num_shards} AS shard_start",
        "start + places[arrival] - shard_start AS slot",
        "greatest(start - shard_start, 0) AS first_slot",
    )
    row = F.col("row").withField("shard", F.col("shard").cast("int"))
    row = row.withField("slot", F.col("slot")).withField(
        "first_slot", F.col("first_slot")
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned as ``shard=<n>/first_slot=<n>/`` to a new path and return the written table.

    Each partition has one file with a sorted, contiguous range of slots, so read a shard by reading its files in order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "first_slot", "slot")
    sorted_df.write.partitionBy("shard", "first_slot").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def add_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add a ``places`` array to each ``bucket`` with the shuffled position of each of its ``rows``.

    Step n swaps row n with the row at a random position up to n. SQL cannot swap array elements, so each row's moves
    are traced instead. A row stays at a position until the next step that selects that position, then moves to that
    step's own position. Sorting the random draws yields these moves, and pointer doubling resolves the final positions.
    """
    steps = buckets.repartition("bucket").selectExpr(
        "*", "explode(sequence(0, int(rows) - 1)) AS step"
    )
    swaps = steps.withColumn(
        "drawn",
        F.pmod(F.xxhash64(F.lit(seed), "bucket", "step"), F.col("step") + 1).cast(
            "int"
        ),
    )
    swaps = swaps.selectExpr(
        "*", "explode(array_distinct(array(drawn, step))) AS place"
    ).selectExpr(
        "*", "lead(step) OVER (PARTITION BY bucket, place ORDER BY step) AS until"
    )
    next_move_sql = "struct(step, coalesce(until, step) AS to)"
    moves = swaps.groupBy(*buckets.columns).agg(
        F.expr(
            "sort_array(collect_list(IF(place = drawn, struct(step, place, until), NULL))) AS first"
        ),
        F.expr(
            f"sort_array(collect_list(IF(place = step, {next_move_sql}, NULL))).to AS later"
        ),
    )
    pointer_doubling_sql = "aggregate(sequence(0, int(log2(rows))), later, (ends, _) -> transform(ends, to -> ends[to]))"
    permutation_sql = f"transform(array({pointer_doubling_sql}), ends -> transform(first, stay -> coalesce(ends[stay.until], stay.place)))[0]"
    return moves.selectExpr(*buckets.columns, f"{permutation_sql} AS places")


def _rehash_duplicate_keys(
    hashed_df: DataFrame, hash_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash rows with duplicate keys, and return all rows plus a DataFrame of just their hashes.

    The first occurrence of a key keeps its hash; occurrence n is rehashed with n as a salt.
    """
    duplicate_hashes = store(
        hash_stats.where("copies > 1").select("draw", "copies"), "repeated-draws"
    )
    flagged_df = join_lookups(
        hashed_df, Lookup(["draw"], duplicate_hashes), spread_by=["draw"]
    )
    sort_columns = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "copy": F.monotonically_increasing_id(),
    }
    duplicates_df = assign_range_slices(
        flagged_df.where("copies IS NOT NULL").withColumns(sort_columns),
        ["draw"],
        list(sort_columns),
    )
    rehashed_df = with_sequence_columns(
        duplicates_df, ["draw"], list(sort_columns)
    ).selectExpr("row", "IF(position = 1, draw, xxhash64(draw, position)) AS draw")
    unique_df = flagged_df.where("copies IS NULL").select("row", "draw")
    return unique_df.union(rehashed_df), hash_stats.where("copies = 1").select(
        "draw"
    ).union(rehashed_df.select("draw"))


def _compute_bucket_offsets(df: DataFrame) -> DataFrame:
    """Compute each bucket's ``rows`` and ``start`` offset with a two-level prefix sum over blocks of buckets."""
    buckets = df.groupBy("bucket").agg(F.count("*").alias("rows"))
    buckets = buckets.withColumn("block", F.expr(f"bucket DIV {_BUCKETS_PER_BLOCK}"))
    blocks = buckets.groupBy("block").agg(F.sum("rows").alias("rows"))
    block_offsets = blocks.selectExpr(
        "block", "sum(rows) OVER (ORDER BY block) - rows AS block_start"
    )
    return buckets.join(block_offsets, "block").selectExpr(
        "bucket",
        "rows",
        "block_start + sum(rows) OVER (PARTITION BY block ORDER BY bucket) - rows AS start",
    )
