"""A Bloom filter for dropping most unmatched rows in the scan stage, before any sort or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of the key count. The false positive rate is about 7% at ten million
# keys and grows with more keys; there are never false negatives.
FILTER_WORDS = 1 << 20


def mark_candidates(
    df: DataFrame, keys_df: DataFrame, flag_column: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Add ``flag_column``, true for every row matching ``keys_df`` on its columns and for some false positives.

    The Bloom filter is stored as a table: each key's hash selects one word and two bits in it. The key columns must
    have the same types on both sides. Matching is null-safe.
    """
    hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 12), {words})")
    bitmask = f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    return joined_df.withColumn(
        flag_column, F.expr(f"({bitmask} & ~coalesce(_bits, 0L)) = 0")
    ).drop("_word", "_bits")
