"""Snapshot history queries over a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.history.backlog import compute_daily_changes, compute_weekly_backlog
from leadline.history.cardinality import estimate_distinct_counts
from leadline.history.current_lines import CurrentLinesTable
from leadline.history.periods import (
    summarise_ready_date_changes,
    compute_status_periods,
)
from leadline.history.vendors import build_vendor_scorecard
from leadline.sources.deliveries import split_into_deliveries
from leadline.sources.scratch import resolve_output_folder, create_scratch_folder
from leadline.sources.tables import Tables, read_table


def order_book_daily_changes(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the order lines opened, closed or changed since the previous day's run."""
    return compute_daily_changes(read_table(spark, data_dir, "po_snapshots"), run_date)


def weekly_backlog_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the open backlog per market as of each Monday."""
    return compute_weekly_backlog(read_table(spark, data_dir, "po_snapshots"), run_date)


def production_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production status periods of each order line."""
    return compute_status_periods(read_table(spark, data_dir, "po_snapshots"))


def ready_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and size of promised ready date changes per order line."""
    return summarise_ready_date_changes(read_table(spark, data_dir, "po_snapshots"))


def vendor_delivery_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each vendor's monthly share of lines delivered on time and in full (OTIF)."""
    tables = Tables.in_folder(spark, data_dir)
    return build_vendor_scorecard(
        tables["po_snapshots"], tables["stage_dates"], run_date
    )


def snapshot_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of orders, lines, items and batches by market and month, with totals."""
    return estimate_distinct_counts(read_table(spark, data_dir, "po_snapshots"))


def order_line_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 4
) -> DataFrame:
    """Build the current order lines table by upserting the snapshot history in incremental loads."""
    current_lines = CurrentLinesTable(
        spark, resolve_output_folder(spark, output_dir, "current_lines")
    )
    snapshots = read_table(spark, data_dir, "po_snapshots")
    for load in split_into_deliveries(
        snapshots, "row_id", loads, f"{create_scratch_folder(spark, 'loads')}/inbox"
    ):
        current_lines.merge(
            spark.read.schema(snapshots.schema).parquet(load.path), load.name
        )
    return current_lines.table.read()
