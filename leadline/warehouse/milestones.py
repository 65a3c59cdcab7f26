"""Milestone dates of open order lines, used as input to the timeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.dates import parse_manual_date, detect_manual_date_format
from leadline.functions.terms import share_sql
from leadline.functions.text import null_as_empty
from leadline.operators.picking import first_per_key
from leadline.sources.schemas import MANUAL_ENTRY_DATES, MILESTONES, PLANNED_DATES
from leadline.warehouse.orders import has_open_status, is_external

# Join key between milestone rows and order lines.
MILESTONE_KEY = (*LINE_KEY, "item")
DATE_COLUMNS = MILESTONES + PLANNED_DATES + MANUAL_ENTRY_DATES
PASSTHROUGH_TEXT_COLUMNS = (
    "batch_id",
    "shipment_number",
    "supplier_payment_terms",
    "historical_anti_po",
)

# Production lead time is the days from order creation to the planned ready date, minus the ordering days.
ORDERING_DAYS = 15
MIN_PRODUCTION_DAYS = 24
ASSUMED_PRODUCTION_DAYS = 50

# Aggregate expressions for the total line count and each milestone's null count.
MILESTONE_COUNTS = (
    "count(*) AS total_lines",
    *(f"count_if({name} IS NULL) AS {name}" for name in MILESTONES),
)


def filter_open_milestones(stage_dates: DataFrame) -> DataFrame:
    """Keep non-intercompany milestone rows with an open status. Also supports streaming DataFrames."""
    return stage_dates.where(has_open_status() & is_external()).selectExpr(
        "po_number AS document_number",
        "line_id",
        "item",
        "row_id",
        *PASSTHROUGH_TEXT_COLUMNS,
        *DATE_COLUMNS,
    )


def build_stage_inputs(
    stage_dates: DataFrame, open_lines: DataFrame, bring: Sequence[str] = ()
) -> DataFrame:
    """Return dates and terms for each open line that has milestones, using its first open milestone row."""
    return derive_stage_inputs(
        first_per_key(filter_open_milestones(stage_dates), MILESTONE_KEY, "row_id"),
        open_lines,
        bring,
    )


def derive_stage_inputs(
    deduped_milestones: DataFrame, open_lines: DataFrame, bring: Sequence[str] = ()
) -> DataFrame:
    """Join milestone rows (one per key) to their open lines and derive the columns used by stage conditions.

    ``bring`` lists additional columns to include from ``open_lines``.
    """
    lines = open_lines.select(
        *MILESTONE_KEY, *bring, "line_ref", null_as_empty("incoterms").alias("inco")
    )
    planned_days = "datediff(CAST(planned_prd AS DATE), CAST(po_created_date AS DATE))"
    production_days = (
        f"coalesce({planned_days} - {ORDERING_DAYS}, {ASSUMED_PRODUCTION_DAYS})"
    )
    derived_cols = {
        **{name: parse_manual_date(name) for name in MANUAL_ENTRY_DATES},
        "pi_applicable": F.expr(
            f"IF({share_sql('supplier_payment_terms', 'PI')} > 0, 1, 0)"
        ),
        "ci_applicable": F.expr(
            f"IF({share_sql('supplier_payment_terms', 'CI')} > 0, 1, 0)"
        ),
        "plt": F.expr(f"greatest({production_days}, {MIN_PRODUCTION_DAYS})"),
    }
    joined = deduped_milestones.withColumns(derived_cols).join(
        lines, list(MILESTONE_KEY)
    )
    return joined.selectExpr(
        *LINE_KEY,
        "line_ref",
        *PASSTHROUGH_TEXT_COLUMNS,
        *DATE_COLUMNS,
        "pi_applicable",
        "ci_applicable",
        "plt",
        "inco",
        *bring,
    )


def parse_manual_dates(stage_dates: DataFrame) -> DataFrame:
    """Return each manually entered date with its parsed value and matching format."""
    manual_dates = stage_dates.select("row_id", *MANUAL_ENTRY_DATES).distinct()
    unpivoted = manual_dates.unpivot("row_id", None, "column_name", "raw_text")
    return unpivoted.where("raw_text IS NOT NULL").withColumns(
        {
            "parsed": parse_manual_date("raw_text"),
            "form_no": detect_manual_date_format("raw_text"),
        }
    )


def count_missing_milestones(stage_inputs: DataFrame) -> DataFrame:
    """Count the lines missing each milestone in a single pass."""
    counts = stage_inputs.selectExpr(*MILESTONE_COUNTS)
    return counts.unpivot(
        "total_lines", None, "column_name", "missing_lines"
    ).selectExpr(
        "column_name",
        "total_lines",
        "missing_lines",
        "try_divide(100 * missing_lines, total_lines) AS missing_pct",
    )
