"""Inbound shipments: their lines, milestones and cargo releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.dates import DOTTED_DAY
from leadline.functions.text import after, empty_as_null, is_filled
from leadline.operators.lookups import Lookup, join_lookups, inner_join_lookup
from leadline.operators.picking import first_per_key
from leadline.warehouse.portal import get_latest_supplier_releases

LINE_QUANTITY_COLUMNS = (
    "quantity_expected",
    "quantity_received",
    "quantity_remaining_to_be_received",
)
HEADER_DETAIL_COLUMNS = """
    freight_forwarder status substatus market_place scm_destination_warehouse shipment_method date_created
    actual_cargo_pick_up_date actual_shipping_date expected_arrival_date actual_arrival_date actual_delivery_date
""".split()


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the latest header for each shipment, ignoring rows without a shipment number."""
    valid_headers = headers.where(is_filled("shipment_number"))
    return first_per_key(
        valid_headers, ["shipment_number"], F.desc("snapshot_date"), F.desc("row_id")
    )


def is_receipt_note() -> Column:
    """Match status changes from in transit to partially or fully received."""
    return F.expr(
        "field_name = 'Status' AND old_value = 'inTransit' AND new_value IN ('partiallyReceived', 'received')"
    )


def release_state(is_released: Column) -> Column:
    return F.when(is_released, "Released").otherwise("Not Released")


def build_inbound_lines(
    shipment_lines: DataFrame, headers: DataFrame, line_keys: DataFrame
) -> DataFrame:
    """Join shipment lines to their latest header and to order lines that ever had an outstanding quantity."""
    order_lines = line_keys.where("was_awaited").select("po_line_unique_key", "line_id")
    shipments = get_latest_headers(headers).select(
        "shipment_number", *HEADER_DETAIL_COLUMNS
    )

    id_columns = ("row_id", "shipment_number", "po", "item")
    lines = shipment_lines.select(
        *id_columns, "join_key", "po_line_unique_key", *LINE_QUANTITY_COLUMNS
    ).distinct()
    lines = inner_join_lookup(
        lines, Lookup(["po_line_unique_key"], order_lines), spread_by=["row_id"]
    )
    lines = inner_join_lookup(
        lines, Lookup(["shipment_number"], shipments), spread_by=["row_id"]
    )
    return lines.select(
        *id_columns,
        "line_id",
        after("join_key", "_").alias("stated_line"),
        F.concat("po", "item", F.col("line_id").cast("string")).alias("line_ref"),
        *LINE_QUANTITY_COLUMNS,
        *HEADER_DETAIL_COLUMNS,
    )


def milestones(headers: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each shipment's booking confirmation time, warehouse receipt time and volume."""
    is_booking = F.expr(
        "field_name = 'External Document Number' AND old_value IS NULL AND new_value IS NOT NULL"
    )
    milestone_times = (
        notes.where(is_booking | is_receipt_note())
        .groupBy("shipment_number")
        .agg(
            F.min(F.when(is_booking, F.col("changed_at"))).alias(
                "booking_confirmed_at"
            ),
            F.min(F.when(is_receipt_note(), F.col("changed_at"))).alias("inbound_at"),
        )
    )
    gross_volume = F.col("gross_volume_cbm")
    has_gross_volume = gross_volume.rlike(r"\A[0-9]+(\.[0-9]+)?\z") & (
        gross_volume.try_cast("double") != 0
    )
    volume = F.when(has_gross_volume, gross_volume.try_cast("double")).otherwise(
        F.col("net_volume_cbm")
    )
    return (
        get_latest_headers(headers)
        .join(milestone_times, "shipment_number", "left")
        .select(
            "shipment_number",
            "booking_confirmed_at",
            "inbound_at",
            volume.alias("volume_cbm"),
        )
    )


def release_dates(
    shipment_lines: DataFrame, headers: DataFrame, line_keys: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the supplier and forwarder cargo release dates for each shipment and batch."""
    batch_lookup = line_keys.select(
        "po_line_unique_key", empty_as_null("batch_id").alias("batch_id")
    )
    forwarder_releases = headers.groupBy("shipment_number").agg(
        F.max(DOTTED_DAY.date("telex_release_date")).alias("forwarder_date")
    )

    lines = shipment_lines.where(is_filled("shipment_number"))
    lines = join_lookups(
        lines, Lookup(["po_line_unique_key"], batch_lookup), spread_by=["row_id"]
    )
    batches = lines.select("shipment_number", "batch_id").distinct()
    batches = join_lookups(
        batches,
        Lookup(["batch_id"], get_latest_supplier_releases(log)),
        spread_by=["shipment_number"],
    )
    return inner_join_lookup(
        batches, Lookup(["shipment_number"], forwarder_releases), spread_by=["batch_id"]
    )


def aggregate_shipment_releases(releases: DataFrame) -> DataFrame:
    """Aggregate ``release_dates`` by shipment. A shipment is released only once all its batches are."""
    return releases.groupBy("shipment_number").agg(
        release_state(F.bool_and(F.col("supplier_date").isNotNull())).alias(
            "supplier_status"
        ),
        release_state(F.bool_and(F.col("forwarder_date").isNotNull())).alias(
            "forwarder_status"
        ),
    )


def with_release_states(releases: DataFrame) -> DataFrame:
    """Add batch-level and shipment-level release statuses to the output of ``release_dates``."""
    batches = releases.withColumn(
        "batch_status", release_state(F.col("supplier_date").isNotNull())
    )
    return join_lookups(
        batches,
        Lookup(["shipment_number"], aggregate_shipment_releases(releases)),
        spread_by=["batch_id"],
    )
