"""Cross-table checks as queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.quality.links import audit_foreign_keys
from leadline.quality.matching import three_way_match
from leadline.quality.order_groups import find_order_groups
from leadline.sources.scratch import resolve_output_folder
from leadline.sources.tables import Tables


def source_link_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate rows, missing keys and orphans for each foreign key, and quarantine the orphans."""
    return audit_foreign_keys(
        Tables.in_folder(spark, data_dir),
        resolve_output_folder(spark, output_dir, "link_quarantine"),
    )


def order_shipment_invoice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each line's ordered, shipped, received and billed quantities and amounts."""
    tables = Tables.in_folder(spark, data_dir)
    return three_way_match(
        tables["po_snapshots"], tables["shipment_lines"], tables["vendor_bills"]
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of orders linked by shared batches or shipments, directly or transitively."""
    tables = Tables.in_folder(spark, data_dir)
    return find_order_groups(tables["batch_lines"], tables["shipment_lines"])
