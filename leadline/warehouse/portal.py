"""Derive current states from the vendor portal's change logs for orders, invoices and packing lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.dates import ISO_SECOND
from leadline.functions.text import after, before, classify, null_as_empty
from leadline.operators.picking import first_per_key

BATCH_ID_LENGTH = 12
ORDER_NUMBER_LENGTH = 8

# Maps each sign-off state to its packing-list statuses. Other statuses are ignored.
SIGNOFF_STATES = {
    "Signed-Off": ("accepted-ffw",),
    "14c. FFW Sign-Off Missing": ("accepted-sm",),
    "14b. SM Sign-Off Missing": (
        "uploaded",
        "ocr1-accepted",
        "ocr2-accepted",
        "ocr2-rejected",
    ),
    "14a. Documents Missing": ("rejected-ffw",),
}

# Maps each invoice workflow state to its portal statuses.
INVOICE_STATES = {
    "04a. SM Review Pending": ("uploaded", "ocr1-accepted", "ocr2-accepted"),
    "04b. Accounting Approval Pending": ("accepted", "pending-ns"),
    "05a. Approved": ("paid",),
    "05b. Pending Approval": ("open-ns", "rejected-ns"),
}
INVOICE_NOT_UPLOADED = "03. PI Upload Pending"

# Sort keys that order sign-off events by recency, most significant first.
SIGNOFF_ORDER_COLUMNS = ("version_created", "approximate_ts", "sequence_number")


def get_packing_list_events(portal_log: DataFrame) -> DataFrame:
    """Return packing-list events with their batch id and version creation timestamp."""
    return portal_log.where(F.col("log_name") == "packing_list").withColumns(
        {
            "batch_id": before("shipment_batch_id_pl_id", "#"),
            "version_created": ISO_SECOND.timestamp("created_date"),
        }
    )


def get_signoff_events(portal_log: DataFrame) -> DataFrame:
    """Return the packing-list events that set a batch's sign-off state."""
    signoff_statuses = [
        status for statuses in SIGNOFF_STATES.values() for status in statuses
    ]
    events = get_packing_list_events(portal_log).where(
        F.col("status").isin(signoff_statuses)
        & (F.length("batch_id") == BATCH_ID_LENGTH)
    )
    return events.withColumn("signoff", classify("status", SIGNOFF_STATES))


def batch_signoffs(portal_log: DataFrame) -> DataFrame:
    """Return each batch's sign-off state from the last event of its latest packing-list version."""
    latest_events = first_per_key(
        get_signoff_events(portal_log),
        ["batch_id"],
        *map(F.desc, SIGNOFF_ORDER_COLUMNS),
    )
    return latest_events.select(
        "batch_id", "signoff", "sequence_number", "approximate_ts"
    )


def get_latest_supplier_releases(portal_log: DataFrame) -> DataFrame:
    """Return the date of the supplier's latest cargo release upload for each batch."""
    uploads = get_packing_list_events(portal_log).where(
        F.col("telex_status") == "uploaded"
    )
    return uploads.groupBy("batch_id").agg(
        F.max("version_created").cast("date").alias("supplier_date")
    )


def get_invoice_events(portal_log: DataFrame) -> DataFrame:
    """Return invoice events with their order number, invoice type and workflow state."""
    return portal_log.where(
        (F.col("log_name") == "invoice") & F.col("vendor_id_po_number").isNotNull()
    ).select(
        "vendor_id_po_number",
        before("invoice_type_invoice_id", "#").alias("invoice_type"),
        null_as_empty(
            F.substring(after("vendor_id_po_number", "#"), 1, ORDER_NUMBER_LENGTH)
        ).alias("po_number"),
        "sequence_number",
        "approximate_ts",
        "status",
        classify("status", INVOICE_STATES, INVOICE_NOT_UPLOADED).alias("portal_status"),
    )


def get_latest_invoice_events(
    portal_log: DataFrame, per: Sequence[str] = ("vendor_id_po_number", "invoice_type")
) -> DataFrame:
    """The newest invoice event, by default of each order's invoice of each type."""
    return first_per_key(
        get_invoice_events(portal_log),
        per,
        F.desc("approximate_ts"),
        F.desc("sequence_number"),
    )


def get_order_events(portal_log: DataFrame) -> DataFrame:
    return portal_log.where(
        (F.col("log_name") == "order") & F.col("po_number").isNotNull()
    )


def get_first_order_events(portal_log: DataFrame) -> DataFrame:
    """Return each order's first event by event time rather than ingestion time."""
    first_events = first_per_key(
        get_order_events(portal_log), ["po_number"], "approximate_ts", "sequence_number"
    )
    return first_events.select(
        "po_number", "sequence_number", "approximate_ts", "snapshot_date", "status"
    )
