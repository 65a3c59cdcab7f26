"""Assign global row numbers to a sorted table of any size.

A range sort splits the rows into partitions (slices), one per task. Each task numbers its own rows, the
result is materialised, and a per-partition offset converts the local indices to global ones. Ending the
sort order with a unique key spreads even heavily skewed values across many partitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.tasks import store

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_IDS_PER_PARTITION = 1 << 33


def range_partition_and_sort(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort the rows and add their partition id (``slice``) and ``index`` within the partition.

    Materialise the result before reading it more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {
            "slice": F.spark_partition_id(),
            "index": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
        }
    )


def numbered(df: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``place``, a consecutive zero-based row number in the given sort order."""
    sorted_df = store(range_partition_and_sort(df, *order), "numbered")
    partition_sizes = dict(sorted_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.select(
        *df.columns,
        (literal_array_lookup(offsets, F.col("slice")) + F.col("index")).alias("place"),
    )


def literal_array_lookup(values: Iterable[int], index: Column) -> Column:
    """Return the element of ``values`` at a zero-based index. The list must be small enough to inline in the plan."""
    return F.get(
        F.expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)"),
        index.cast("int"),
    )
