"""Manually entered blockers for lines, orders, batches and shipments."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.sql import case_when, literal
from leadline.functions.text import empty_as_null, is_filled
from leadline.operators.lookups import Lookup, join_lookups
from leadline.operators.picking import first_per_key
from leadline.trackers.sheets import get_sheet_date


class BlockerSheetConfig(NamedTuple):
    """Per-sheet settings: default text for empty cells, placeholders treated as empty, and the key column."""

    default: str
    placeholders: tuple[str, ...] = ()
    key: str = "key_cell"


BLOCKER_SHEETS = {
    "prepayment": BlockerSheetConfig("No PI Blocker Mentioned"),
    "compliance": BlockerSheetConfig("No Compliance Blocker Mentioned"),
    "prd": BlockerSheetConfig("No PRD Blocker Mentioned"),
    "cprd": BlockerSheetConfig("No CPRD Blocker Mentioned"),
    "g2": BlockerSheetConfig("No G2 Blocker Mentioned", placeholders=("0", " ")),
    "g4": BlockerSheetConfig("No G4 Blocker Mentioned", placeholders=("0", " ")),
    "qc": BlockerSheetConfig("No QC Blocker Mentioned"),
    "spd": BlockerSheetConfig("No SPD Blocker Mentioned", placeholders=("0",)),
    "ffw_status": BlockerSheetConfig("No FFW Comment Mentioned"),
    "telex_supplier": BlockerSheetConfig("No Telex Blocker Mentioned", key="side_cell"),
    "telex_ffw": BlockerSheetConfig("No FFW Telex Blocker Mentioned"),
}


def get_blocker_entries(
    tracker_rows: DataFrame, sheets: Iterable[str] = BLOCKER_SHEETS
) -> DataFrame:
    """Return ``sheet``, ``lookup_key``, ``row_id`` and ``blocker`` for each current row of the given sheets."""
    configs_by_condition = {
        f"sheet = {literal(name)}": BLOCKER_SHEETS[name] for name in sheets
    }
    key_sql = case_when(
        ((condition, config.key) for condition, config in configs_by_condition.items()),
        "NULL",
    )
    text_sql = case_when(
        (
            (condition, _text_or_default(config))
            for condition, config in configs_by_condition.items()
        ),
        "NULL",
    )
    blocker_sql = """CASE WHEN sheet = 'compliance' AND side_cell = 'Yes' THEN 'Compliance Blocker Resolved'
                      WHEN sheet = 'g4' THEN trim(text) ELSE text END"""
    entries = tracker_rows.where(" OR ".join(configs_by_condition)).selectExpr(
        "*", f"{key_sql} AS lookup_key", f"{text_sql} AS text"
    )
    return entries.where("lookup_key IS NOT NULL").selectExpr(
        "sheet", "lookup_key", "row_id", f"{blocker_sql} AS blocker"
    )


def get_first_blockers(tracker_rows: DataFrame) -> DataFrame:
    """Deduplicate blockers by sheet and key, keeping the first row."""
    return first_per_key(
        get_blocker_entries(tracker_rows), ["sheet", "lookup_key"], "row_id"
    ).drop("row_id")


def compute_blocker_ages(tracker_rows: DataFrame, run_date: date) -> DataFrame:
    """Count the consecutive daily sheets on which each current entry was listed, and on which it was unchanged.

    Both windows have at most one row per calendar day in each partition, so partitions do not grow with the entry count.
    """
    current_sheet_date = F.lit(get_sheet_date(run_date))
    history = tracker_rows.where(
        (F.col("sheet_date") <= current_sheet_date) & is_filled("key_cell")
    )
    sheet_age = F.row_number().over(
        Window.partitionBy("sheet").orderBy(F.desc("sheet_date"))
    )
    sheet_dates = (
        history.select("sheet", "sheet_date")
        .distinct()
        .withColumn("sheet_age", sheet_age)
    )

    entries = first_per_key(history, ["sheet", "key_cell", "sheet_date"], "row_id")
    entries = entries.select(
        "sheet",
        "key_cell",
        "sheet_date",
        empty_as_null(F.trim("main_cell")).alias("text"),
    )
    entries = join_lookups(
        entries, Lookup(["sheet", "sheet_date"], sheet_dates), spread_by=["key_cell"]
    )

    recency_window = Window.partitionBy("sheet", "key_cell").orderBy(
        F.desc("sheet_date")
    )
    ranked_entries = entries.withColumns(
        {
            "entry_age": F.row_number().over(recency_window),
            "blocker": F.first("text").over(recency_window),
        }
    )
    latest_change_age = F.min(
        F.when(~F.col("text").eqNullSafe(F.col("blocker")), F.col("entry_age"))
    )
    streaks = (
        ranked_entries.where("entry_age = sheet_age")
        .groupBy("sheet", "key_cell", "blocker")
        .agg(
            F.min("sheet_date").alias("listed_since"),
            F.max("entry_age").alias("listed_days"),
            F.coalesce(latest_change_age - 1, F.max("entry_age")).alias(
                "same_blocker_days"
            ),
            F.max("sheet_date").alias("last_listed"),
        )
    )
    return streaks.where(F.col("last_listed") == current_sheet_date).drop("last_listed")


def _text_or_default(config: BlockerSheetConfig) -> str:
    is_empty = " OR ".join(
        [
            "main_cell IS NULL",
            *(
                f"main_cell = {literal(placeholder)}"
                for placeholder in config.placeholders
            ),
        ]
    )
    return f"IF({is_empty}, {literal(config.default)}, main_cell)"
