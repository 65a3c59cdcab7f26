"""Streaming job entry points. Each job ingests new files from ``inbox`` or, if none is given, replays its
source table from ``data_dir`` in several micro-batches, then returns the stored result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.sources.scratch import resolve_output_folder
from leadline.sources.tables import Tables, read_table
from leadline.streaming.backlog import VendorBacklog
from leadline.streaming.live_table import LiveTable
from leadline.streaming.overdue import OverdueStages
from leadline.streaming.portal import BatchSignoffs, ConfirmationAlerts, PortalActivity
from leadline.streaming.transit import ShipmentTransits
from leadline.timeline.loading import StageFile, select_rule_set, load_stage_graph
from leadline.warehouse.orders import open_lines


def stream_vendor_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the open lines, units and value for each vendor."""
    return _run_stream(
        VendorBacklog(
            spark, resolve_output_folder(spark, output_dir, "vendor_backlog")
        ),
        data_dir,
        inbox,
    )


def stream_batch_signoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the latest sign-off status and first sign-off time for each shipment batch."""
    return _run_stream(
        BatchSignoffs(
            spark, resolve_output_folder(spark, output_dir, "batch_signoffs")
        ),
        data_dir,
        inbox,
    )


def stream_portal_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return daily counts of portal events, rejections and late events."""
    return _run_stream(
        PortalActivity(
            spark, resolve_output_folder(spark, output_dir, "portal_activity")
        ),
        data_dir,
        inbox,
    )


def stream_confirmation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return orders that were not confirmed within three days of appearing on the portal."""
    folder = resolve_output_folder(spark, output_dir, "confirmation_alerts")
    return _run_stream(ConfirmationAlerts(spark, folder, run_date), data_dir, inbox)


def stream_shipment_transit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the receipt time and days in transit for each departed shipment."""
    headers = read_table(spark, data_dir, "shipment_headers")
    return _run_stream(
        ShipmentTransits(
            spark, resolve_output_folder(spark, output_dir, "transits"), headers
        ),
        data_dir,
        inbox,
    )


def stream_overdue_stage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Return active critical-path stages that are past their target date, with their owning teams."""
    graph = load_stage_graph(Tables.in_folder(spark, data_dir), stage_file)
    lines = open_lines(read_table(spark, data_dir, "po_snapshots"))
    folder = resolve_output_folder(spark, output_dir, "overdue_stages")
    return _run_stream(
        OverdueStages(
            spark, folder, lines, graph, run_date, select_rule_set(stage_file)
        ),
        data_dir,
        inbox,
    )


def _run_stream(table: LiveTable, data_dir: str, inbox: str | None) -> DataFrame:
    return (
        table.catch_up(inbox)
        if inbox
        else table.replay(read_table(table.spark, data_dir, table.source))
    )
