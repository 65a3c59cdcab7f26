"""Backtest timeline projections against actual dates to identify inaccurate lead times.

Stage dates are computed twice on each line's row: once with current data and once as of the cut-off.
This avoids joining forecasts to actuals, and only one partial aggregate per stage is shuffled.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import days_between, midnight
from leadline.sources.schemas import MILESTONES
from leadline.sources.tables import create_settings_table
from leadline.timeline.propagation import Timeline
from leadline.warehouse.milestones import build_stage_inputs

DEFAULT_CUT_OFF = date(2025, 3, 15)

# Maps each planned date column to the milestone at which it becomes known.
KNOWN_AT_COLUMNS = {
    "first_prd_date": "receive_first_prd_date",
    "batch_spd": "spd_ts",
    "qi_date": "qc_schedule_date",
}


def build_backtest_inputs(stage_dates: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Return current milestones for lines open on a past date, even if since closed, with ``prd`` as of that date."""
    return build_stage_inputs(
        stage_dates.withColumn("final_status", F.lit("Open")), open_lines, bring=["prd"]
    )


def mask_future_values(lines: DataFrame, cut_off: date) -> DataFrame:
    """Mask values in the ``build_backtest_inputs`` output that became known on or after the cut-off."""
    masked_df = lines.withColumns(
        {
            name: F.expr(f"IF({name} < {midnight(cut_off)}, {name}, NULL)")
            for name in MILESTONES
        }
    )
    planned_dates = {
        name: F.expr(f"IF({milestone} IS NULL, NULL, {name})")
        for name, milestone in KNOWN_AT_COLUMNS.items()
    }
    return masked_df.withColumns({**planned_dates, "final_prd_date": F.col("prd")})


def compute_forecast_errors(timeline: Timeline, cut_off: date) -> DataFrame:
    """Return forecast error metrics per stage for a timeline built on ``build_backtest_inputs``.

    ``projected`` counts lines where the stage was incomplete and had a target at the cut-off; ``resolved`` counts
    those that have since completed it. Errors are in whole days, rounded down; a positive error counts as ``late``.
    """
    columns = timeline.lines.columns
    actuals_df = timeline.facts(beside=columns).select(
        *columns, F.col("stages.actual").alias("outcomes")
    )
    forecast_df = replace(
        timeline, lines=mask_future_values(actuals_df, cut_off)
    ).facts(["outcomes"])
    error_struct = f"""struct(stage.stage_id, stage.own IS NULL AND stage.target IS NOT NULL AS is_projected,
                      IF(stage.own IS NULL, {days_between("happened", "stage.target")}, NULL) AS error)"""
    errors_df = forecast_df.selectExpr(
        f"inline_outer(zip_with(stages, line.outcomes, (stage, happened) -> {error_struct}))"
    )
    count_conditions = {
        "projected": "is_projected",
        "resolved": "error IS NOT NULL",
        "late": "error > 0",
        "early": "error < 0",
    }
    metrics_df = errors_df.groupBy("stage_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
    )
    stages = create_settings_table(
        actuals_df.sparkSession, zip(timeline.graph.places), "stage_id string"
    )
    return stages.join(metrics_df, "stage_id", "left").fillna(0, list(count_conditions))
