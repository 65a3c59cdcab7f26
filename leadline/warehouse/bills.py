"""Deposits and goods invoices as recorded in the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.operators.lookups import Lookup, inner_join_lookup
from leadline.warehouse.orders import get_keys_open_on_last_day
from leadline.warehouse.portal import ORDER_NUMBER_LENGTH

# Ledger statuses of a deposit, highest precedence first. Any other status ranks last.
STATUS_PRECEDENCE = ("paid in full", "pending approval", "open")

# A line's bills are pre-aggregated in chunks spanning this many row ids, which bounds each chunk's size.
ROW_IDS_PER_CHUNK = 16_384


def get_latest_deposit_statuses(
    bills: DataFrame, snapshots: DataFrame, open_orders: DataFrame | None = None
) -> DataFrame:
    """Return the latest status of each deposit bill on an open order, keeping all statuses tied on snapshot date.

    Pass precomputed ``open_orders`` to avoid rescanning the snapshots.
    """
    if open_orders is None:
        open_orders = get_keys_open_on_last_day(snapshots, ["document_number"])
    deposits = bills.where(
        (F.col("feed") == "prepayment") & ~F.col("bill_number").contains("cancelled")
    )
    po_number = F.right("s_c_po", F.lit(ORDER_NUMBER_LENGTH)).alias("po_number")
    max_snapshot_date = F.max("snapshot_date").alias("snapshot_date")
    statuses = deposits.groupBy("bill_number", po_number, "status").agg(
        max_snapshot_date
    )

    latest_date_lookup = Lookup(
        ["bill_number", "snapshot_date"],
        deposits.groupBy("bill_number").agg(max_snapshot_date),
    )
    statuses = inner_join_lookup(
        statuses, latest_date_lookup, spread_by=["bill_number"]
    )
    statuses = inner_join_lookup(
        statuses, Lookup(["po_number"], open_orders), spread_by=["bill_number"]
    )

    position = F.array_position(
        F.lit(list(STATUS_PRECEDENCE)), F.lower(F.trim("status"))
    )
    return statuses.withColumn(
        "status_rank",
        F.when(position > 0, position)
        .otherwise(len(STATUS_PRECEDENCE) + 1)
        .cast("int"),
    )


def get_invoice_lines(bills: DataFrame) -> DataFrame:
    """Return the invoice lines that reference an order line. The result may contain duplicates."""
    invoice_lines = bills.where(
        (F.col("feed") == "invoice_line") & F.col("po_line_unique_key").isNotNull()
    )
    return invoice_lines.select(
        "po_line_unique_key",
        "row_id",
        "bill_number",
        "status",
        "amount_eur",
        "quantity",
    )


def aggregate_bills_per_line(bills: DataFrame) -> DataFrame:
    """List the bills for each order line in ledger order and compute their totals.

    Aggregation runs in two phases to handle skew: a line with many bills is sorted and summed in
    chunks across many tasks, and the final phase only combines the partial results.
    """
    partial_aggregates = (
        get_invoice_lines(bills)
        .distinct()
        .groupBy(
            "po_line_unique_key",
            F.expr(f"row_id DIV {ROW_IDS_PER_CHUNK}").alias("chunk"),
        )
        .agg(
            F.count("*").alias("bill_rows"),
            _ordered_listagg("bill_number", "row_id").alias("bill_numbers"),
            _ordered_listagg("status", "row_id").alias("statuses"),
            F.sum("amount_eur").alias("amount_eur"),
            F.sum("quantity").alias("quantity"),
        )
    )
    return partial_aggregates.groupBy("po_line_unique_key").agg(
        F.sum("bill_rows").alias("bill_rows"),
        _ordered_listagg("bill_numbers", "chunk").alias("bill_numbers"),
        _ordered_listagg("statuses", "chunk").alias("statuses"),
        F.sum("amount_eur").alias("amount_eur"),
        F.sum("quantity").alias("quantity"),
    )


def _ordered_listagg(value_col: str, order_col: str) -> Column:
    return F.expr(f"listagg({value_col}, ', ') WITHIN GROUP (ORDER BY {order_col})")
