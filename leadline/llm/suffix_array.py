"""Sort all suffixes of many sequences with the difference cover modulo 3 (DC3) algorithm.

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort the symbol triples at the sampled positions, 1 and 2 modulo 3, and assign each a dense rank (its name).
2. If the ranks are not unique, recursively sort the suffixes of the rank sequences.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions together within two
   steps, so two symbols and one known rank are enough to compare them.

Recursion does not move symbols. Each level triples the ``stride`` between a symbol and its successor.
Every sort is a range sort with the suffix key as tiebreaker, so frequent triples are split across partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.slices import literal_array_lookup, range_partition_and_sort
from leadline.llm.tasks import map_partitions, store

SUFFIX_KEY = ("sequence", "position")

_NAMES_SCHEMA = (
    "sequence bigint, position int, slice int, name bigint, "
    "summary struct<head: string, tail: string, names: bigint, size: bigint>"
)
_COUNTS_SCHEMA = "sequence bigint, position int, slice int, pairing int, leads boolean, before bigint"


def rank_suffixes(symbols: DataFrame, depths: DataFrame) -> DataFrame:
    """Return the one-based ``rank`` of each suffix.

    ``symbols`` must have ``sequence``, a consecutive zero-based ``position`` and a non-null ``symbol``.
    A suffix stops at the end of its sequence and sorts before any longer suffix that has it as a prefix.

    ``depths`` gives the required sort ``depth``, in symbols, for each ``sequence``. Two suffixes that match up to
    either one's depth may tie or appear in any order. Each recursion includes only sequences that need more depth.
    """
    symbol_ranks, all_unique = _dense_rank_keys(symbols, ["symbol"])
    partial_ranks = (
        symbol_ranks if all_unique else _compute_partial_ranks(symbol_ranks, 1, depths)
    )
    return partial_ranks.groupBy(*SUFFIX_KEY).agg(F.sum("rank").alias("rank"))


def _compute_partial_ranks(
    symbol_ranks: DataFrame, stride: int, depths: DataFrame
) -> DataFrame:
    """Return rows whose ``rank`` values sum, per suffix, to its one-based rank."""
    symbols = symbol_ranks.withColumnRenamed("rank", "symbol")
    triples = symbols.withColumns(
        {
            "second": _lead_or_zero("symbol", 1, stride),
            "third": _lead_or_zero("symbol", 2, stride),
        }
    )
    sample, all_unique = _dense_rank_keys(
        triples.where(_residue(stride) != 0), ["symbol", "second", "third"]
    )
    deep_sequences = depths.where(F.col("depth") > 3 * stride)
    sample = sample.withColumn("finer", F.lit(0).cast("bigint"))
    if not all_unique and not deep_sequences.isEmpty():
        recursive_ranks = _compute_partial_ranks(
            sample.drop("finer").join(deep_sequences, "sequence", "left_semi"),
            3 * stride,
            deep_sequences,
        )
        sample = sample.unionByName(
            recursive_ranks.withColumnRenamed("rank", "finer"), allowMissingColumns=True
        )
    return _merge_residue_classes(symbols, sample, stride)


def _residue(stride: int) -> Column:
    return F.expr(f"CAST(position DIV {stride} % 3 AS int)")


def _lead_or_zero(column: str, offset: int, stride: int) -> Column:
    """Return the value ``offset`` strides ahead in the sequence, or 0 (lower than every rank) past its end."""
    return F.lead(column, offset, 0).over(
        Window.partitionBy("sequence", F.col("position") % stride).orderBy("position")
    )


def _dense_rank_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """Return the one-based dense ``rank`` of each row's keys, and whether all ranks are unique."""
    local_ranks = store(
        map_partitions(
            range_partition_and_sort(df, *keys, *SUFFIX_KEY),
            partial(_dense_rank_partition, keys),
            _NAMES_SCHEMA,
        ),
        "names",
    )
    offsets = {}
    num_distinct = 0
    num_rows = 0
    last_key = None
    for partition_id, summary in sorted(
        local_ranks.where("sequence IS NULL").select("slice", "summary").collect()
    ):
        offsets[partition_id] = num_distinct - (summary.head == last_key)
        num_distinct = offsets[partition_id] + summary.names
        num_rows = num_rows + summary.size
        last_key = summary.tail
    offset = literal_array_lookup(
        (offsets.get(n, 0) for n in range(max(offsets, default=0) + 1)), F.col("slice")
    )
    return (
        local_ranks.where("sequence IS NOT NULL").select(
            *SUFFIX_KEY, (offset + F.col("name")).alias("rank")
        ),
        num_distinct == num_rows,
    )


def _dense_rank_partition(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Dense-rank the keys of a sorted partition, then emit a summary row with its boundary keys and counts."""
    first_key = None
    last_key = None
    num_distinct = 0
    num_rows = 0
    for batch in batches:
        batch_first, batch_last = (
            repr([batch[key][row].as_py() for key in keys]) for row in (0, -1)
        )
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        ranks = num_distinct + np.cumsum(
            np.r_[batch_first != last_key, np.any(key_changes, axis=0)]
        )
        first_key = first_key or batch_first
        last_key = batch_last
        num_distinct = int(ranks[-1])
        num_rows = num_rows + len(batch)
        yield batch["sequence"], batch["position"], batch["slice"], ranks, [None] * len(
            batch
        )
    if num_rows:
        yield [None], [None], batch["slice"][:1], [None], [
            (first_key, last_key, num_distinct, num_rows)
        ]


def _merge_residue_classes(
    symbols: DataFrame, sample: DataFrame, stride: int
) -> DataFrame:
    """Merge the three residue classes by sorting them pairwise: pairing n holds residues n (leading) and n + 1.

    In the pairing where its residue leads, a suffix counts all preceding suffixes; in its other pairing, only
    those of the leading residue. The sum counts every smaller suffix exactly once. The sample is ordered by
    triple ``rank``, with ties broken by ``finer``, the rank from the recursive step.
    """
    ranked_symbols = (
        symbols.unionByName(sample, allowMissingColumns=True)
        .repartition("sequence")
        .groupBy(*SUFFIX_KEY)
        .agg(
            F.max("symbol").alias("symbol"),
            F.sum("rank").alias("rank"),
            F.sum("finer").alias("finer"),
        )
    )
    paired_df = ranked_symbols.withColumns(
        {
            "residue": _residue(stride),
            "second": _lead_or_zero("symbol", 1, stride),
            "ranks": F.array(
                _lead_or_zero("rank", 1, stride),
                "rank",
                _lead_or_zero("rank", 2, stride),
            ),
            "finers": F.array(
                _lead_or_zero("finer", 1, stride),
                "finer",
                _lead_or_zero("finer", 2, stride),
            ),
        }
    ).selectExpr("*", "explode(array(residue, (residue + 2) % 3)) AS pairing")
    keyed_df = paired_df.selectExpr(
        *SUFFIX_KEY,
        "pairing",
        "pairing = residue AS leads",
        "IF(pairing = 1, 0, symbol) AS first",
        "IF(pairing = 2, second, 0) AS second",
        "ranks[pairing] AS rest",
        "finers[pairing] AS finer",
    )
    sorted_df = range_partition_and_sort(
        keyed_df, "pairing", "first", "second", "rest", "finer", *SUFFIX_KEY
    )
    local_counts = store(
        map_partitions(
            sorted_df.select(*SUFFIX_KEY, "slice", "pairing", "leads"),
            _count_preceding_in_partition,
            _COUNTS_SCHEMA,
        ),
        "merge",
    )
    sizes = {
        tuple(key): size
        for *key, size in local_counts.groupBy("slice", "pairing", "leads")
        .count()
        .collect()
    }
    offsets, totals = [], Counter()
    for partition_id in range(max(sizes, default=[0])[0] + 1):
        for pairing in range(3):
            offsets += [
                totals[pairing, True],
                totals[pairing, True] + totals[pairing, False],
            ]
            totals.update(
                {
                    (pairing, is_leading): sizes.get(
                        (partition_id, pairing, is_leading), 0
                    )
                    for is_leading in (False, True)
                }
            )
    offset = literal_array_lookup(
        offsets, F.expr("6 * slice + 2 * pairing + int(leads)")
    )
    return local_counts.select(*SUFFIX_KEY, (offset + F.col("before")).alias("rank"))


def _count_preceding_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    row_counts, leading_counts = Counter(), Counter()
    for batch in batches:
        pairings = batch["pairing"].to_numpy()
        is_leading = batch["leads"].to_numpy(zero_copy_only=False)
        counts = []
        for pairing in range(3):
            leading_mask = is_leading[pairings == pairing]
            counts.append(
                np.where(
                    leading_mask,
                    row_counts[pairing] + np.arange(1, len(leading_mask) + 1),
                    leading_counts[pairing] + leading_mask.cumsum(),
                )
            )
            row_counts[pairing] += len(leading_mask)
            leading_counts[pairing] += int(leading_mask.sum())
        yield *batch.columns, np.concatenate(counts)
