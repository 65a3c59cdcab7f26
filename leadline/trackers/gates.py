"""Go/no-go verdicts from the pay-run, cargo-release, pickup and booking sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import case_when, literal

# The only action on the supplier's release sheet that marks the cargo as released.
SUPPLIER_RELEASED = "Green1:Released by Supplier(Copy BOL available on VP)"

# SQL aggregate expression for each sheet, computing one verdict per key.
VERDICT_EXPRESSIONS = {
    "payrun": "trim(min_by(main_cell, row_id))",
    "booking_form": "max_by(main_cell, row_id)",
    "fob": "coalesce(min_by(main_cell, row_id), min_by(side_cell, row_id))",
    "ffw_blockers": "IF(min_by(main_cell, row_id) IS NULL OR min_by(side_cell, row_id) LIKE 'Yes%', 'Yes', 'No')",
    "telex_supplier": f"IF(bool_and(main_cell <=> {literal(SUPPLIER_RELEASED)}), 'Released', 'Not Released')",
    "telex_ffw": "trim(min_by(side_cell, row_id))",
}


def get_gate_verdicts(tracker_rows: DataFrame) -> DataFrame:
    """Return one ``verdict`` per sheet and key. Nulls in the selected row are not filled from other rows."""
    verdict_sql = case_when(
        (
            (f"sheet = {literal(sheet)}", agg_sql)
            for sheet, agg_sql in VERDICT_EXPRESSIONS.items()
        ),
        "NULL",
    )
    return (
        tracker_rows.where(F.col("sheet").isin(*VERDICT_EXPRESSIONS))
        .groupBy("sheet", "key_cell")
        .agg(F.expr(verdict_sql).alias("verdict"))
    )


def get_sheet_verdicts(
    tracker_rows: DataFrame, sheet: str, output_col: str
) -> DataFrame:
    """Return one sheet's verdict for each ``key_cell``, in the column named by ``output_col``."""
    return (
        tracker_rows.where(F.col("sheet") == sheet)
        .groupBy("key_cell")
        .agg(F.expr(VERDICT_EXPRESSIONS[sheet]).alias(output_col))
    )
