"""Filter and clean the tracker sheets for a run date."""

from __future__ import annotations

from calendar import FRIDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.text import empty_as_null, is_filled
from leadline.operators.lookups import Lookup, join_lookups

# Sheets that are recreated every business day. All others are undated.
DAILY_SHEETS = (
    "compliance",
    "cprd",
    "g2",
    "g4",
    "prd",
    "prepayment",
    "spd",
    "telex_supplier",
)
UNDATED_SHEETS = tuple(
    """booking_form doc_register doc_worklist ffw_blockers ffw_status fob packaging paid_orders payrun priority qc
    telex_ffw transparency transparency_master""".split()
)


def get_sheet_date(run_date: date) -> date:
    """Return the effective sheet date: the run date, or the previous Friday on weekends."""
    return run_date - timedelta(days=max(0, run_date.weekday() - FRIDAY))


def filter_current_rows(tracker_rows: DataFrame, run_date: date) -> DataFrame:
    """Keep keyed rows that are undated or match the effective sheet date, with no fallback to other dates."""
    is_current = F.col("sheet_date").isNull() | (
        F.col("sheet_date") == F.lit(get_sheet_date(run_date))
    )
    cleaned_cols = [
        empty_as_null(name).alias(name) for name in ("main_cell", "side_cell", "note")
    ]
    return tracker_rows.where(is_current & is_filled("key_cell")).select(
        "row_id", "sheet", "key_cell", *cleaned_cols
    )


def mark_first_and_last(sheet_rows: DataFrame, within: str = "sheet") -> DataFrame:
    """Flag the first and last row per key in each group of the ``within`` column (by default, each sheet)."""
    row_id_bounds = sheet_rows.groupBy(within, "key_cell").agg(
        F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row")
    )
    joined = join_lookups(
        sheet_rows, Lookup([within, "key_cell"], row_id_bounds), spread_by=["row_id"]
    )
    return joined.selectExpr(
        *sheet_rows.columns,
        "row_id = first_row AS is_first",
        "row_id = last_row AS is_last",
    )


def find_missing_daily_sheets(tracker_rows: DataFrame, run_date: date) -> list[str]:
    """Return the daily sheets that have no rows for the effective sheet date."""
    is_current = F.col("sheet_date") == F.lit(get_sheet_date(run_date))
    daily_rows = tracker_rows.where(is_current & F.col("sheet").isin(*DAILY_SHEETS))
    present_sheets = {
        row.sheet for row in daily_rows.select("sheet").distinct().collect()
    }
    return [sheet for sheet in DAILY_SHEETS if sheet not in present_sheets]
