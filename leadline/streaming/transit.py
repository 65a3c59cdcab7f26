"""Shipment transit times, updated incrementally from status notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.functions.sql import days_between
from leadline.functions.text import is_filled
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup
from leadline.sources.keyed_table import KeyedTable
from leadline.sources.scratch import materialize
from leadline.streaming.live_table import LiveTable
from leadline.warehouse.shipments import get_latest_headers, is_receipt_note


class ShipmentTransits(LiveTable):
    """Matches each shipment's first departure to the earliest receipt at or after it.

    A late-arriving departure can match any previously seen receipt, so all receipts must be retained.
    They are stored in a table rather than a list in streaming state, which could grow too large for
    a single shipment. Each micro-batch recomputes only the affected shipments.
    """

    source = "shipment_notes"
    reads = (
        "row_id",
        "shipment_number",
        "changed_at",
        "field_name",
        "old_value",
        "new_value",
    )
    keys = ("shipment_number", "changed_at", "is_receipt")
    schema = "shipment_number string, changed_at timestamp_ntz, is_receipt boolean"

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame) -> None:
        super().__init__(spark, folder)
        carriers = get_latest_headers(headers).select(
            "shipment_number", "freight_forwarder", "shipment_method"
        )
        self._carriers = materialize(carriers, "carriers")
        transit_schema = """shipment_number string, departed_at timestamp_ntz, received_at timestamp_ntz, transit_days int,
                      freight_forwarder string, shipment_method string"""
        self.transits = KeyedTable(
            spark, f"{folder}/transits", ["shipment_number"], transit_schema
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        is_departure = F.expr("field_name = 'Status' AND new_value = 'inTransit'")
        notes = source_df.where(
            is_filled("shipment_number") & F.col("changed_at").isNotNull()
        )
        return notes.where(is_departure | is_receipt_note()).select(
            "shipment_number", "changed_at", (~is_departure).alias("is_receipt")
        )

    def store(self, changes: DataFrame, batch_name: str) -> None:
        self.table.upsert(changes.distinct(), batch_name)
        notes = self.table.read(
            matching=self.table.rows_of(batch_name).select("shipment_number")
        )
        carriers = Lookup(["shipment_number"], self._carriers)
        self.transits.upsert(
            join_lookups(
                _match_departures_to_receipts(notes),
                carriers,
                spread_by=["shipment_number"],
            ),
            batch_name,
        )

    def result(self) -> DataFrame:
        return self.transits.read()


def _match_departures_to_receipts(notes: DataFrame) -> DataFrame:
    departures = (
        notes.where("NOT is_receipt")
        .groupBy("shipment_number")
        .agg(F.min("changed_at").alias("departed_at"))
    )
    notes_with_departure = inner_join_lookup(
        notes, Lookup(["shipment_number"], departures), spread_by=["changed_at"]
    )
    transits = notes_with_departure.groupBy("shipment_number", "departed_at").agg(
        F.expr(
            "min(changed_at) FILTER (WHERE is_receipt AND changed_at >= departed_at) AS received_at"
        )
    )
    return transits.withColumn(
        "transit_days", F.expr(days_between("received_at", "departed_at"))
    )
