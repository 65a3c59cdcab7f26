"""Open backlog per vendor, updated incrementally as order snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.operators.stacking import union_by_name
from leadline.sources.keyed_table import KeyedTable
from leadline.streaming.live_table import LiveTable
from leadline.warehouse.orders import derive_line_states

# Sum monetary values as decimals, so that retracting a line leaves no floating-point error.
_MONEY_TYPE = "decimal(38,10)"
# Values that would overflow the decimal total are only counted there, and are summed separately at read time.
_IS_VALUE_OUT_OF_RANGE = "(abs(pending_value) >= 1e16) <=> true"


class VendorBacklog(LiveTable):
    """Track the latest snapshot of each order line. When it changes, the line's old contribution is
    subtracted from its vendor's total and the new one added, so totals never need a full recompute.
    """

    source = "po_snapshots"
    reads = (
        "row_id",
        *LINE_KEY,
        "snapshot_datetime",
        "po_vendor",
        "final_status",
        "scm_po_scm_memo",
        "quantity",
        "quantity_fulfilled",
        "item_rate_eur",
    )
    keys = LINE_KEY
    schema = """document_number string, line_id bigint, is_open boolean, po_vendor string,
                pending_units bigint, pending_value double"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        totals_schema = f"po_vendor string, open_lines bigint, pending_units bigint, pending_value {_MONEY_TYPE}, outsized bigint"
        self.totals = KeyedTable(
            spark, f"{folder}/totals", ["po_vendor"], totals_schema
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        state = F.struct(
            "snapshot_datetime",
            "is_open",
            "row_id",
            "po_vendor",
            "pending_units",
            "pending_value",
        )
        latest_df = (
            derive_line_states(stream_df)
            .groupBy(*LINE_KEY)
            .agg(F.max(state).alias("state"))
        )
        return latest_df.select(*LINE_KEY, "state.*").drop(
            "snapshot_datetime", "row_id"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)
        new_df = self.table.rows_of(batch_name)
        old_df = self.table.read(matching=new_df.select(*LINE_KEY), before=batch_name)
        self.totals.add(
            _backlog_deltas(new_df, 1).unionByName(_backlog_deltas(old_df, -1)),
            batch_name,
        )

    def result(self) -> DataFrame:
        vendors_df = self.totals.read().where("open_lines > 0")
        totals_df = vendors_df.drop("outsized").withColumn(
            "pending_value", F.col("pending_value").cast("double")
        )
        if vendors_df.where("outsized > 0").isEmpty():
            return totals_df
        out_of_range_df = (
            self.table.read()
            .where(f"is_open AND {_IS_VALUE_OUT_OF_RANGE}")
            .select("po_vendor", "pending_value")
        )
        sum_exprs = (F.sum(name).alias(name) for name in totals_df.columns[1:])
        return (
            union_by_name([totals_df, out_of_range_df])
            .groupBy("po_vendor")
            .agg(*sum_exprs)
        )


def _backlog_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    return lines_df.where("is_open").selectExpr(
        "po_vendor",
        f"{sign}L AS open_lines",
        f"{sign} * pending_units AS pending_units",
        f"CAST(IF({_IS_VALUE_OUT_OF_RANGE}, 0, coalesce({sign} * pending_value, 0)) AS {_MONEY_TYPE}) AS pending_value",
        f"{sign}L * int({_IS_VALUE_OUT_OF_RANGE}) AS outsized",
    )
