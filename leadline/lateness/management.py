"""Management summaries and follow-up worklists built from the days-late view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.operators.picking import top_n_per_key
from leadline.sources.scratch import materialize

SUMMARY_LEVELS = ("reporting_status", "final_team", "days_bucket")
WORKLIST_LENGTH = 20


def build_ageing_summary(days_late_view: DataFrame) -> DataFrame:
    """Roll up lines, orders, units and value by phase, team and bucket; ``depth`` is the number of grouping levels.

    Lines are pre-aggregated per order, so the rollup expands far fewer rows. A placeholder row
    ensures that the grand total is present even when there are no open lines.
    """
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("pending_units", "pending_value")
    ]
    order_totals = days_late_view.groupBy(*SUMMARY_LEVELS, "document_number").agg(
        F.count("*").alias("line_count"), *sum_exprs
    )
    placeholder_row = days_late_view.sparkSession.sql("SELECT 0L AS line_count")
    rollup_totals = (
        order_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*SUMMARY_LEVELS)
        .agg(
            (len(SUMMARY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("document_number").alias("order_count"),
            *sum_exprs,
        )
    )
    return rollup_totals.where("line_count > 0 OR depth = 0").select(
        "depth",
        *SUMMARY_LEVELS,
        "line_count",
        "order_count",
        "pending_units",
        "pending_value",
    )


def worklists(days_late_view: DataFrame, max_lines: int = WORKLIST_LENGTH) -> DataFrame:
    """Return each contact's most overdue lines and overdue line count, excluding lines with a rule override."""
    columns = (*LINE_KEY, "status_code", "blocker", "overdue_days", "pending_value")
    lines = materialize(
        days_late_view.select("contact", "override_text", *columns), "worklists"
    )
    overdue_lines = lines.where("overdue_days > 0 AND override_text = ''")
    sort_order = [F.desc("overdue_days"), F.desc_nulls_last("pending_value"), *LINE_KEY]
    overdue_counts = overdue_lines.groupBy("contact").agg(
        F.count("*").alias("overdue_lines")
    )
    top_lines = top_n_per_key(
        overdue_lines, ["contact"], sort_order, max_lines, "place"
    )
    return top_lines.join(overdue_counts, "contact").select(
        "contact", "place", *columns, "overdue_lines"
    )
