"""Streaming tables built from the vendor portal log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.sql import midnight
from leadline.streaming.live_table import LiveTable
from leadline.warehouse.portal import (
    SIGNOFF_ORDER_COLUMNS,
    get_order_events,
    get_signoff_events,
)

CONFIRMATION_DEADLINE_DAYS = 3
# An event that arrives more than this long after its event time is counted as late.
LATE_EVENT_THRESHOLD = "INTERVAL 24 HOURS"


class BatchSignoffs(LiveTable):
    """Latest sign-off status and first sign-off time for each shipment batch."""

    source = "portal_log"
    reads = (
        "sequence_number",
        "log_name",
        "approximate_ts",
        "shipment_batch_id_pl_id",
        "created_date",
        "status",
    )
    keys = ("batch_id",)
    schema = "batch_id string, signoff string, sequence_number bigint, first_signed_at timestamp_ntz"

    def changes(self, source_df: DataFrame) -> DataFrame:
        events_by_batch = get_signoff_events(source_df).groupBy("batch_id")
        states = events_by_batch.agg(
            F.max(F.struct(*SIGNOFF_ORDER_COLUMNS, "signoff")).alias("newest"),
            F.min(
                F.when(F.col("signoff") == "Signed-Off", F.col("approximate_ts"))
            ).alias("first_signed_at"),
        )
        return states.select(
            "batch_id", "newest.signoff", "newest.sequence_number", "first_signed_at"
        )


class PortalActivity(LiveTable):
    """Daily event, rejection and late-event counts per log, deduplicated by sequence number."""

    source = "portal_log"
    reads = ("sequence_number", "log_name", "approximate_ts", "snapshot_date", "status")
    keys = ("log_name", "event_day")
    schema = "log_name string, event_day date, event_count bigint, rejections bigint, late_events bigint"

    def changes(self, source_df: DataFrame) -> DataFrame:
        events = source_df.selectExpr(
            "sequence_number",
            "log_name",
            "CAST(approximate_ts AS DATE) AS event_day",
            "contains(status, 'rejected') AS is_rejection",
            f"snapshot_date > approximate_ts + {LATE_EVENT_THRESHOLD} AS is_late",
        )
        return (
            events.dropDuplicates(["sequence_number"])
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("event_count"),
                F.count_if("is_rejection").alias("rejections"),
                F.count_if("is_late").alias("late_events"),
            )
        )


class ConfirmationAlerts(LiveTable):
    """Orders the supplier did not confirm by the deadline. A late-arriving but on-time confirmation clears the alert."""

    source = "portal_log"
    reads = ("sequence_number", "log_name", "approximate_ts", "po_number", "status")
    keys = ("po_number",)
    schema = "po_number string, alert string, listed_at timestamp_ntz, due_at timestamp_ntz, confirmed_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, run_date: date) -> None:
        super().__init__(spark, folder)
        self._alert = F.expr(
            f"""CASE WHEN confirmed_at > due_at THEN 'confirmed_late'
                     WHEN confirmed_at IS NULL AND due_at < {midnight(run_date)} THEN 'unconfirmed' END"""
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        events_by_order = get_order_events(source_df).groupBy("po_number")
        states = events_by_order.agg(
            F.min("approximate_ts").alias("listed_at"),
            F.expr(
                f"min(approximate_ts) + INTERVAL {CONFIRMATION_DEADLINE_DAYS} DAYS"
            ).alias("due_at"),
            F.min(
                F.when(F.col("status") == "confirmed", F.col("approximate_ts"))
            ).alias("confirmed_at"),
        )
        return states.withColumn("alert", self._alert)

    def result(self) -> DataFrame:
        """Return open alerts, re-evaluated at the run date because an order can become overdue without new events."""
        return (
            self.table.read()
            .withColumn("alert", self._alert)
            .where("alert IS NOT NULL")
        )
