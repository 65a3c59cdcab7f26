"""Build the twelve extracts that feed the daily run from their source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame

from leadline.operators.concurrency import run_concurrently
from leadline.sources.scratch import materialize
from leadline.sources.tables import Tables
from leadline.warehouse import (
    batches,
    bills,
    milestones,
    orders,
    portal,
    products,
    shipments,
)

SOURCE_TABLES = (
    "po_snapshots",
    "stage_dates",
    "batch_lines",
    "shipment_headers",
    "shipment_lines",
    "portal_log",
    "vendor_bills",
    "product_master",
)

EXTRACT_NAMES = (
    "open_order_lines",
    "batch_signoff_status",
    "open_batch_rollup",
    "inbound_shipment_lines",
    "shipment_telex_rollup",
    "latest_invoice_uploads",
    "prepayment_bill_status",
    "first_portal_entry",
    "master_data_blockers",
    "compliance_records",
    "stage_input_extract",
    "hs_code_status",
)

# Writes a DataFrame under a name and returns a DataFrame that reads it back.
MaterializeFn = Callable[[DataFrame, str], DataFrame]


class Extracts:
    """Lazy DataFrames, built on first access so a job reads only the tables it needs."""

    def __init__(self, tables: Tables) -> None:
        self.tables = tables
        self._line_ends: DataFrame | None = None

    def store_shared(self, materialize_fn: MaterializeFn = materialize) -> None:
        """Materialize shared intermediate DataFrames. Only extracts first accessed after this call reuse them."""

        def materialize_sequentially(*names: str) -> None:
            for name in names:
                setattr(self, name, materialize_fn(getattr(self, name), name))

        def materialize_order_book() -> None:
            self.store_line_ends(materialize_fn)
            materialize_sequentially("open_order_lines")

        run_concurrently(
            self.tables.spark,
            [
                materialize_order_book,
                partial(materialize_sequentially, "line_keys", "release_dates"),
            ],
        )

    def store_line_ends(self, materialize_fn: MaterializeFn = materialize) -> Extracts:
        """Precompute which lines are open, to speed up jobs that read most columns of the order book."""
        snapshots = self.tables["po_snapshots"]
        self._line_ends = materialize_fn(orders.line_ends(snapshots), "line_ends")
        self.open_order_lines = orders.open_lines(snapshots, self._line_ends)
        return self

    @cached_property
    def line_keys(self) -> DataFrame:
        return orders.line_keys(self.tables["po_snapshots"])

    @cached_property
    def open_order_lines(self) -> DataFrame:
        return orders.open_lines(self.tables["po_snapshots"])

    @cached_property
    def batch_signoff_status(self) -> DataFrame:
        return portal.batch_signoffs(self.tables["portal_log"])

    @cached_property
    def open_batch_rollup(self) -> DataFrame:
        return batches.aggregate_open_batches(
            self.tables["batch_lines"], self.tables["po_snapshots"]
        )

    @cached_property
    def inbound_shipment_lines(self) -> DataFrame:
        tables = self.tables
        return shipments.build_inbound_lines(
            tables["shipment_lines"], tables["shipment_headers"], self.line_keys
        )

    @cached_property
    def release_dates(self) -> DataFrame:
        tables = self.tables
        return shipments.release_dates(
            tables["shipment_lines"],
            tables["shipment_headers"],
            self.line_keys,
            tables["portal_log"],
        )

    @cached_property
    def shipment_telex_rollup(self) -> DataFrame:
        return shipments.with_release_states(self.release_dates)

    @cached_property
    def latest_invoice_uploads(self) -> DataFrame:
        return portal.get_latest_invoice_events(self.tables["portal_log"])

    @cached_property
    def prepayment_bill_status(self) -> DataFrame:
        open_orders = (
            None if self._line_ends is None else orders.get_open_orders(self._line_ends)
        )
        return bills.get_latest_deposit_statuses(
            self.tables["vendor_bills"], self.tables["po_snapshots"], open_orders
        )

    @cached_property
    def first_portal_entry(self) -> DataFrame:
        return portal.get_first_order_events(self.tables["portal_log"])

    @cached_property
    def master_data_blockers(self) -> DataFrame:
        return products.get_ordered_item_blocks(
            self.tables["product_master"], self.tables["po_snapshots"]
        )

    @cached_property
    def compliance_records(self) -> DataFrame:
        return products.get_first_compliance_verdicts(self.tables["product_master"])

    @cached_property
    def stage_input_extract(self) -> DataFrame:
        return milestones.build_stage_inputs(
            self.tables["stage_dates"], self.open_order_lines
        )

    @cached_property
    def hs_code_status(self) -> DataFrame:
        return products.unpivot_customs_codes(self.tables["product_master"])
