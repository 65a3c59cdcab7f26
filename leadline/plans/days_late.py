"""The days-late job, which joins the report with the timeline and writes it at three levels of detail."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.lateness.view import (
    day_buckets,
    merge_milestones,
    require_unique_lines,
    with_days_late,
)
from leadline.operators.concurrency import run_concurrently
from leadline.report.layout import delivery_report
from leadline.report.topics import ReportInputs
from leadline.sources.line_tables import materialize_step
from leadline.sources.scratch import resolve_output_folder, write_and_read
from leadline.sources.versions import Versions
from leadline.timeline.loading import StageFile, build_timeline


def days_late_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute days late for each open line at its current status, after applying override rules.

    Writes ``merged`` (the report with milestone dates), ``with_delays`` (the same plus delay
    columns) and ``day_buckets`` (the narrow table, which is returned) as a single version.
    """
    inputs = ReportInputs.in_folder(spark, data_dir, run_date).store_shared()
    timeline = build_timeline(inputs.extracts, run_date, stage_file=stage_file)
    report_df, milestones_df = run_concurrently(
        spark,
        [
            lambda: materialize_step(delivery_report(inputs), "report"),
            lambda: materialize_step(timeline.lines, "stage-input"),
        ],
    )
    require_unique_lines(report_df)
    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'days_late')}/{run_date}"
    ).writing() as path:
        merge_milestones(report_df, milestones_df).write.parquet(f"{path}/merged")
        # Pass the unmerged report so the rules see the same columns as in every other job.
        days_late_df = with_days_late(
            report_df, replace(timeline, lines=milestones_df), inputs.mappings
        )
        with_delays_df = write_and_read(
            merge_milestones(days_late_df, milestones_df), f"{path}/with_delays"
        )
        return write_and_read(day_buckets(with_delays_df), f"{path}/day_buckets")
