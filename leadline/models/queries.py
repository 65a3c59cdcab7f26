"""Job entry points that run the models on a folder of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.models.late_risk import placed_lines, score_late_risk
from leadline.models.transit_days import get_departed_shipments, predict_transit_days
from leadline.models.vendor_segments import build_delay_profiles, with_segments
from leadline.sources.scratch import resolve_output_folder
from leadline.sources.tables import Tables, read_table
from leadline.timeline.loading import StageFile, build_timeline
from leadline.warehouse.extracts import Extracts


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Score late-delivery risk for order lines due from two months before the start of the run month onward."""
    tables = Tables.in_folder(spark, data_dir)
    lines = placed_lines(tables["po_snapshots"], tables["stage_dates"])
    model_dir = resolve_output_folder(spark, output_dir, "late_risk_model")
    return score_late_risk(
        lines, _month_start(run_date, months_back=2), run_date, model_dir
    )


def transit_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict transit days for shipments departing from three months before the start of the run month onward."""
    shipments = get_departed_shipments(read_table(spark, data_dir, "shipment_headers"))
    model_dir = resolve_output_folder(spark, output_dir, "transit_days_model")
    return predict_transit_days(
        shipments, _month_start(run_date, months_back=3), model_dir
    )


def vendor_delay_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute each vendor's mean delay at the five vendor-dependent stages and assign it to one of four segments."""
    extracts = Extracts(Tables.in_folder(spark, data_dir))
    timeline = build_timeline(extracts, run_date, stage_file=stage_file)
    return with_segments(build_delay_profiles(timeline, extracts.open_order_lines))


def _month_start(day: date, months_back: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)
