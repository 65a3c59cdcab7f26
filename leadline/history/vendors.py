"""Vendor delivery metrics: on time, in full, and on time in full (OTIF)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY, PLANNED_DELIVERY_DAYS
from leadline.warehouse.orders import (
    is_external,
    get_latest_snapshots,
    filter_numbered_orders,
)


def due_date() -> Column:
    """Return a line's delivery due date, derived from its planned ready date."""
    return F.date_add(F.col("planned_prd").cast("date"), PLANNED_DELIVERY_DAYS)


def add_on_time_flag(lines: DataFrame, stage_dates: DataFrame) -> DataFrame:
    """Add ``due_date`` and ``is_on_time`` (false if no delivery is recorded). Expects one row per line."""
    deliveries = (
        stage_dates.where("actual_delivery_date IS NOT NULL")
        .groupBy(F.col("po_number").alias("document_number"), "line_id")
        .agg(F.min("actual_delivery_date").cast("date").alias("delivered_on"))
    )
    is_on_time = F.coalesce(F.col("delivered_on") <= due_date(), F.lit(False))
    return lines.join(deliveries, list(LINE_KEY), "left").withColumns(
        {"due_date": due_date(), "is_on_time": is_on_time}
    )


def build_vendor_scorecard(
    snapshots: DataFrame, stage_dates: DataFrame, run_date: date
) -> DataFrame:
    """Return due, on-time, in-full and OTIF line counts and the OTIF rate per vendor and month."""
    due_lines = get_latest_snapshots(filter_numbered_orders(snapshots), LINE_KEY).where(
        is_external() & (due_date() < F.lit(run_date))
    )
    is_in_full = F.col("quantity_fulfilled") >= F.col("quantity")
    monthly_counts = (
        add_on_time_flag(due_lines, stage_dates)
        .groupBy("po_vendor", F.trunc("due_date", "month").alias("due_month"))
        .agg(
            F.count("*").alias("due_lines"),
            F.count_if("is_on_time").alias("on_time"),
            F.count_if(is_in_full).alias("in_full"),
            F.count_if(F.col("is_on_time") & is_in_full).alias("perfect"),
        )
    )
    return monthly_counts.withColumn(
        "perfect_rate", F.col("perfect") / F.col("due_lines")
    )
