"""Historical views of the open order book."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import array_of, midnight
from leadline.warehouse.orders import get_latest_states, derive_line_states

# Columns tracked by the daily change report.
TRACKED_COLUMNS = (
    "batch_id",
    "final_status",
    "prd",
    "production_status",
    "quantity",
    "quantity_fulfilled",
)
# The first Monday with snapshot data.
FIRST_WEEK = date(2024, 5, 13)


def compute_daily_changes(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the order lines opened, closed or changed since the previous day's run.

    Both order books are computed in a single scan and partial aggregation, without a join.
    """
    previous_cutoff = midnight(run_date - timedelta(days=1))
    state_sql = (
        f"IF(is_open, struct({', '.join(TRACKED_COLUMNS)}, pending_units), NULL)"
    )
    latest_state_sql = (
        f"max_by({state_sql}, struct(snapshot_datetime, is_open, row_id))"
    )
    order_books = (
        derive_line_states(snapshots.where(f"snapshot_datetime < {midnight(run_date)}"))
        .groupBy(*LINE_KEY)
        .agg(
            F.expr(
                f"{latest_state_sql} FILTER (WHERE snapshot_datetime < {previous_cutoff}) AS old"
            ),
            F.expr(f"{latest_state_sql} AS new"),
        )
    )
    changed_columns_sql = array_of(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRACKED_COLUMNS
    )
    return order_books.where("old IS DISTINCT FROM new").selectExpr(
        *LINE_KEY,
        "CASE WHEN old IS NULL THEN 'opened' WHEN new IS NULL THEN 'closed' ELSE 'changed' END AS change_kind",
        f"filter({changed_columns_sql}, name -> name IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL) AS changed_columns",
        "old.pending_units AS old_units",
        "new.pending_units AS new_units",
    )


def compute_weekly_backlog(
    snapshots: DataFrame, run_date: date, first_week: date = FIRST_WEEK
) -> DataFrame:
    """Return open lines, units and value per market at each week start from ``first_week`` to the run date.

    Each line state is valid for a range of weeks. To avoid one row per line and week, states are
    aggregated by market and week range, and only those aggregates are exploded into weeks. The
    window that finds the end of each range sees at most one row per week for each line.
    """
    week_count = (run_date - first_week).days // 7 + 1
    days_since_start = F.datediff(
        F.col("snapshot_datetime").cast("date"), F.lit(first_week)
    )
    states = derive_line_states(snapshots).withColumn(
        "from_week", F.greatest(F.floor(days_since_start / 7) + 1, F.lit(0)).cast("int")
    )
    weekly_states = get_latest_states(
        states.where(F.col("from_week") < week_count), [*LINE_KEY, "from_week"]
    )
    next_state_week = F.lead("from_week", default=week_count).over(
        Window.partitionBy(*LINE_KEY).orderBy("from_week")
    )

    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("pending_units", "pending_value")
    ]
    range_totals = (
        weekly_states.withColumn("to_week", next_state_week - 1)
        .where("is_open")
        .groupBy("marketplace_header", "from_week", "to_week")
        .agg(F.count("*").alias("open_lines"), *sum_exprs)
    )
    exploded_totals = range_totals.withColumn(
        "week", F.explode(F.sequence("from_week", "to_week"))
    )
    week_start = F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start")
    return exploded_totals.groupBy(week_start, "marketplace_header").agg(
        F.sum("open_lines").alias("open_lines"), *sum_exprs
    )
