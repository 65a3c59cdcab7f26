"""Skew-tolerant row numbers and lag/lead values within ordered groups.

A window sorts each group in one task, which is the cheapest plan until a group is too large for
a task. In that case the rows are range-partitioned into evenly sized slices, the window runs per
slice, and the few groups that span a slice boundary are corrected using per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.session import get_shuffle_partitions
from leadline.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Groups up to this size fit easily in one task, regardless of their share of the rows.
SMALL_GROUP_ROWS = 20_000
_SAMPLE_FRACTION = 0.01


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than an average shuffle partition.

    Counts are estimated from a sample. The result only selects between two plans, both of them exact.
    """
    key_counts_df = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    max_count, total_count = key_counts_df.agg(F.max("count"), F.sum("count")).first()
    if not max_count or max_count / _SAMPLE_FRACTION <= SMALL_GROUP_ROWS:
        return False
    return max_count >= total_count / get_shuffle_partitions(df.sparkSession)


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID that is non-decreasing in each group's sort order.

    Range bounds come from random sampling, so the result is materialized: a retried task must
    see the same slices as the first attempt.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    return materialize(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
    )


def slice_if_skewed(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return assign_range_slices(df, keys, order_by) if has_skewed_key(df, keys) else df


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Add row number, group size and lag/lead columns. ``order_by`` must be unique within each group.

    Adds ``position`` (1-based), ``group_size``, and the structs ``previous`` and ``next`` with the
    ``order_by`` and ``value_columns`` of the adjacent rows, null at either end of the group. Input
    from ``assign_range_slices`` is processed per slice, even if it has since been filtered.
    """
    is_sliced = SLICE_COLUMN in df.columns
    window = Window.partitionBy(*keys, *([SLICE_COLUMN] if is_sliced else [])).orderBy(
        *order_by
    )
    values = F.struct(*order_by, *value_columns)
    sequenced_df = df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "previous": F.lag(values).over(window),
            "next": F.lead(values).over(window),
        }
    )
    return (
        _apply_boundary_corrections(
            sequenced_df,
            _compute_slice_boundaries(df.withColumn("_values", values), keys),
            keys,
        )
        if is_sliced
        else sequenced_df
    )


def _compute_slice_boundaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-slice row offset, group size and adjacent values for groups that span slices.

    Only the first and last group of a slice can cross a boundary, so there are at most two rows per slice.
    """
    slice_stats_df = df.groupBy(*keys, SLICE_COLUMN).agg(
        F.count("*").alias("_rows"),
        F.min("_values").alias("_head"),
        F.max("_values").alias("_tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundary = F.struct(
        (F.sum("_rows").over(group_window) - F.col("_rows")).alias("rows_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
        F.lag("_tail").over(group_window).alias("previous"),
        F.lead("_head").over(group_window).alias("next"),
    )
    return (
        slice_stats_df.withColumn("_seam", boundary)
        .where("_seam.group_size > _rows")
        .select(F.struct(*keys, SLICE_COLUMN).alias("_piece"), "_seam")
    )


def _apply_boundary_corrections(
    sequenced_df: DataFrame, boundaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = sequenced_df.join(
        F.broadcast(boundaries_df),
        F.struct(*keys, SLICE_COLUMN) == F.col("_piece"),
        "left",
    )
    return joined_df.withColumns(
        {
            "position": F.col("position") + F.coalesce("_seam.rows_before", F.lit(0)),
            "group_size": F.coalesce("_seam.group_size", "group_size"),
            "previous": F.coalesce("previous", "_seam.previous"),
            "next": F.coalesce("next", "_seam.next"),
        }
    ).drop("_piece", "_seam")
