"""Run the timeline, days-late view and exports with a custom workflow and compare it with the standard one."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.lateness.days import DELAY_COLUMNS
from leadline.lateness.view import with_days_late
from leadline.operators.concurrency import run_concurrently
from leadline.plans.publishing import publish
from leadline.plans.timeline_run import build_matrix_write_jobs
from leadline.report.layout import delivery_report
from leadline.report.topics import ReportInputs
from leadline.sources.line_tables import materialize_step
from leadline.sources.scratch import materialize, resolve_output_folder, write_and_read
from leadline.sources.versions import Versions
from leadline.timeline.delays import rank_bottlenecks
from leadline.timeline.exports import MEASURES, input_with_final_dates
from leadline.timeline.loading import StageFile, select_rule_set, load_stage_graph
from leadline.timeline.propagation import Timeline
from leadline.timeline.stage_file import FORMULA_TABLE


def custom_workflow_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Write all outputs using custom stages and return each line's change in lateness from the standard workflow.

    Stages are loaded from ``stage_file``, falling back to the formula table in ``data_dir``. Writes ``matrices``,
    ``input_with_dates``, ``team_delays``, ``days_late`` and the CSV ``export`` as a single version.
    """
    inputs = ReportInputs.in_folder(spark, data_dir, run_date)
    stage_files = (stage_file or f"{data_dir}/{FORMULA_TABLE}", None)
    graphs = [load_stage_graph(inputs.tables, file) for file in stage_files]
    extracts = inputs.store_shared().extracts

    def compute_timelines() -> tuple[Timeline, Timeline, DataFrame]:
        lines_df = materialize_step(extracts.stage_input_extract, "stage-input")
        custom, standard = (
            Timeline(lines_df, graph, select_rule_set(file)(run_date))
            for graph, file in zip(graphs, stage_files)
        )
        return (
            custom,
            standard,
            materialize(
                custom.nested(lines_df.columns, only=list(MEASURES)), "timeline"
            ),
        )

    report_df, (custom_timeline, standard_timeline, nested_df) = run_concurrently(
        spark,
        [
            lambda: materialize_step(delivery_report(inputs), "report"),
            compute_timelines,
        ],
    )

    def write_view_and_export(path: str) -> DataFrame:
        written_df = write_and_read(
            with_days_late(report_df, custom_timeline, inputs.mappings),
            f"{path}/days_late",
        )
        publish(written_df.select(*report_df.columns, "days_bucket"), f"{path}/export")
        return written_df

    with Versions(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'custom_workflow')}/{run_date}",
    ).writing() as path:
        input_with_dates_df = input_with_final_dates(
            nested_df, custom_timeline.graph, custom_timeline.lines.columns
        )
        custom_df, baseline_df, *_ = run_concurrently(
            spark,
            [
                partial(write_view_and_export, path),
                partial(with_days_late, report_df, standard_timeline, inputs.mappings),
                lambda: rank_bottlenecks(custom_timeline).write.parquet(
                    f"{path}/team_delays"
                ),
                partial(input_with_dates_df.write.parquet, f"{path}/input_with_dates"),
                *build_matrix_write_jobs(
                    nested_df, custom_timeline.graph, f"{path}/matrices"
                ),
            ],
        )
    return _compare_with_baseline(custom_df, baseline_df)


def _compare_with_baseline(custom_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    baseline_delays_df = baseline_df.selectExpr(
        *LINE_KEY,
        "overdue_days AS standard_overdue_days",
        "days_bucket AS standard_bucket",
    )
    custom_delays_df = custom_df.select(
        *LINE_KEY,
        "status_code",
        "sub_code",
        "stage_id",
        *DELAY_COLUMNS,
        "days",
        "days_bucket",
    )
    return custom_delays_df.join(baseline_delays_df, list(LINE_KEY)).selectExpr(
        "*",
        "overdue_days - standard_overdue_days AS overdue_shift",
        "days_bucket <> standard_bucket AS bucket_changed",
    )
