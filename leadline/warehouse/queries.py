"""Warehouse extract queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.tables import Tables, read_table
from leadline.warehouse import bills, milestones, orders, shipments
from leadline.warehouse.extracts import Extracts


def open_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each open order line, with its pending units and value."""
    return _load_extracts(spark, data_dir).store_line_ends().open_order_lines


def payment_terms_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's payment terms into deposit, goods and bill-of-lading shares and credit days."""
    return orders.parse_payment_terms(read_table(spark, data_dir, "po_snapshots"))


def batch_signoff_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's packing-list sign-off status, showing which sign-off is still pending."""
    return _load_extracts(spark, data_dir).batch_signoff_status


def latest_invoice_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vendor portal status per order and invoice type."""
    return _load_extracts(spark, data_dir).latest_invoice_uploads


def first_portal_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and status of each order's first vendor portal event."""
    return _load_extracts(spark, data_dir).first_portal_entry


def open_batch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freight booking for each batch with an open line."""
    return _load_extracts(spark, data_dir).open_batch_rollup


def inbound_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment lines with their shipment status and matching order line."""
    return _load_extracts(spark, data_dir).inbound_shipment_lines


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's booking confirmation, warehouse arrival and volume."""
    tables = Tables.in_folder(spark, data_dir)
    return shipments.milestones(tables["shipment_headers"], tables["shipment_notes"])


def shipment_telex_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier and forwarder release statuses per shipment and batch."""
    return _load_extracts(spark, data_dir).shipment_telex_rollup


def line_invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills for each order line, with their totals."""
    return bills.aggregate_bills_per_line(read_table(spark, data_dir, "vendor_bills"))


def prepayment_bill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger status of each deposit bill on an open order, ranked by precedence."""
    return _load_extracts(spark, data_dir).prepayment_bill_status


def master_data_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items blocked in a market they were ordered for, with the action to take."""
    return _load_extracts(spark, data_dir).master_data_blockers


def compliance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one compliance verdict per item, market and vendor."""
    return _load_extracts(spark, data_dir).compliance_records


def hs_code_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's customs code and its availability status per market."""
    return _load_extracts(spark, data_dir).hs_code_status


def typed_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result for each manually entered pickup and inspection date."""
    return milestones.parse_manual_dates(read_table(spark, data_dir, "stage_dates"))


def stage_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of open lines missing each milestone date."""
    return milestones.count_missing_milestones(
        _load_extracts(spark, data_dir).stage_input_extract
    )


def _load_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(Tables.in_folder(spark, data_dir))
