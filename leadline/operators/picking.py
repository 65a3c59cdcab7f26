"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies a limit on ``row_number`` before the shuffle (a partial ``WindowGroupLimit``),
    so each input task emits at most ``n`` rows per key, regardless of skew. This applies for
    ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Only exact duplicates may tie on ``order_by``.

    Like ``max_by`` over a struct, this reduces the data before the shuffle, but it still lets
    Spark prune unused columns from the scan.
    """
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
