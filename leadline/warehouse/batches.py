"""Freight bookings for the batches in which order lines are shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import is_filled
from leadline.warehouse.orders import get_keys_open_on_last_day

BOOKING_DETAIL_COLUMNS = """
    vp_booking_status freight_forwarder po_number incoterms shipment_method scrd_delay_reasons scr_date ccrd_by_freight
    cfs_cut_off expected_pickup_date actual_pickup_date gate_in_date expected_shipping_date actual_shipping_date
""".split()


def aggregate_open_batches(batch_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per batch with an open line, taking the maximum of each booking column to resolve conflicts."""
    batched_snapshots = snapshots.where(is_filled("batch_id"))
    open_batch_ids = (
        get_keys_open_on_last_day(batched_snapshots, ["batch_id", "line_id"])
        .select("batch_id")
        .distinct()
    )
    booking_details = batch_lines.groupBy("batch_id").agg(
        *(F.expr(f"max({name}) AS {name}") for name in BOOKING_DETAIL_COLUMNS)
    )
    booking_status = (
        F.when(F.col("vp_booking_status") == "Cancelled", "Not Booked")
        .when(is_filled("vp_booking_status") | is_filled("freight_forwarder"), "Booked")
        .otherwise("Not Booked")
    )
    return booking_details.join(open_batch_ids, "batch_id").withColumn(
        "booking_status", booking_status
    )
