"""Changes in order line values between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.operators.picking import first_per_key
from leadline.operators.sequences import (
    has_skewed_key,
    with_sequence_columns,
    assign_range_slices,
)
from leadline.warehouse.orders import filter_numbered_orders

_TIME_ORDER_COLUMNS = ("snapshot_datetime",)


def compute_status_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per line and contiguous production status period, treating null as a distinct status."""
    sequenced = with_sequence_columns(
        _deduplicate_snapshots(snapshots, "production_status"),
        LINE_KEY,
        _TIME_ORDER_COLUMNS,
        ["production_status"],
    )
    period_starts = sequenced.where(
        "previous IS NULL OR previous.production_status IS DISTINCT FROM production_status"
    )
    period_starts = period_starts.withColumnsRenamed(
        {"position": "first_point", "group_size": "point_count"}
    )
    return with_sequence_columns(
        period_starts, LINE_KEY, _TIME_ORDER_COLUMNS, ["first_point"]
    ).selectExpr(
        *LINE_KEY,
        "CAST(position AS INT) AS run_no",
        "production_status",
        "snapshot_datetime AS valid_from",
        "next.snapshot_datetime AS valid_to",
        "coalesce(next.first_point, point_count + 1) - first_point AS snapshots",
    )


def summarise_ready_date_changes(snapshots: DataFrame) -> DataFrame:
    """Summarise the count, direction and size of promised ready date changes, omitting lines with none."""
    ready_dates = (
        _deduplicate_snapshots(snapshots, "prd")
        .where("prd IS NOT NULL")
        .withColumn("day", F.col("prd").cast("date"))
    )
    date_diffs = with_sequence_columns(
        ready_dates, LINE_KEY, _TIME_ORDER_COLUMNS, ["day"]
    ).withColumn("move", F.datediff("day", "previous.day"))
    first_date = F.min_by("day", "snapshot_datetime")
    last_date = F.max_by("day", "snapshot_datetime")
    line_summary = date_diffs.groupBy(*LINE_KEY).agg(
        F.expr("count_if(move <> 0) AS moves"),
        F.expr("count_if(move > 0) AS pushes"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.datediff(last_date, first_date).alias("net_days"),
        F.expr("max(move) FILTER (WHERE move <> 0) AS largest_move"),
    )
    return line_summary.where("moves > 0")


def _deduplicate_snapshots(snapshots: DataFrame, value_column: str) -> DataFrame:
    """Deduplicate to one row per line and snapshot time, partitioned for ``with_sequence_columns``.

    If no line key is skewed, all downstream steps reuse a single shuffle on that key.
    """
    rows = filter_numbered_orders(snapshots).select(
        *LINE_KEY, *_TIME_ORDER_COLUMNS, "row_id", value_column
    )
    if has_skewed_key(rows, LINE_KEY):
        return assign_range_slices(
            first_per_key(rows, [*LINE_KEY, *_TIME_ORDER_COLUMNS], F.desc("row_id")),
            LINE_KEY,
            _TIME_ORDER_COLUMNS,
        )
    return first_per_key(
        rows.repartition(*LINE_KEY), [*LINE_KEY, *_TIME_ORDER_COLUMNS], F.desc("row_id")
    )
