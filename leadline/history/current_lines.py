"""A persisted table of each order line's current values, updated by incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.text import is_not_blank
from leadline.sources.keyed_table import KeyedTable
from leadline.sources.schemas import SCHEMAS, to_ddl
from leadline.sources.versions import Versions
from leadline.warehouse.orders import filter_numbered_orders

_VALUE_COLUMNS = (
    "final_status",
    "production_status",
    "quantity",
    "quantity_fulfilled",
    "prd",
    "batch_id",
)
_COLUMNS = (*LINE_KEY, "row_id", "snapshot_datetime", "first_seen", *_VALUE_COLUMNS)
_COLUMN_TYPES = {**SCHEMAS["po_snapshots"], "first_seen": "timestamp_ntz"}


class CurrentLinesTable:
    """The latest snapshot and first-seen timestamp of each order line, including closed lines.

    The merge uses only max and min aggregations, so the result is independent of load boundaries,
    load order and duplicates. Rows without an order number are written to ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{folder}/lines",
            LINE_KEY,
            to_ddl({name: _COLUMN_TYPES[name] for name in _COLUMNS}),
        )
        self.quarantine = Versions(spark, f"{folder}/quarantine")

    def merge(self, snapshots: DataFrame, load_id: str) -> None:
        """Upsert a load of snapshots unless ``load_id`` was already applied. Safe to retry after an interruption."""
        if load_id in self.table.applied():
            return
        if not self.quarantine.labelled(load_id):
            with self.quarantine.writing(load_id) as path:
                snapshots.where(
                    ~is_not_blank("document_number").eqNullSafe(True)
                ).write.parquet(path)

        incoming = (
            filter_numbered_orders(snapshots)
            .withColumn("first_seen", F.col("snapshot_datetime"))
            .select(*_COLUMNS)
        )
        existing = self.table.read(matching=incoming.select(*LINE_KEY))
        merged = (
            incoming.unionByName(existing)
            .groupBy(*LINE_KEY)
            .agg(
                F.max(F.struct("snapshot_datetime", "row_id", *_VALUE_COLUMNS)).alias(
                    "newest"
                ),
                F.min("first_seen").alias("first_seen"),
            )
        )
        self.table.upsert(merged.select("*", "newest.*").select(*_COLUMNS), load_id)
