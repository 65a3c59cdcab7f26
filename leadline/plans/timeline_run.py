"""The timeline job and its exports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadline.domain import DEFAULT_RUN_DATE
from leadline.operators.concurrency import run_concurrently
from leadline.session import get_setting
from leadline.sources.csv_files import csv_writer
from leadline.sources.scratch import materialize, resolve_output_folder
from leadline.sources.versions import Versions, replace_table
from leadline.timeline import exports
from leadline.timeline.graph import StageGraph
from leadline.timeline.loading import StageFile, load_timeline
from leadline.timeline.rules import LegacyRules
from leadline.warehouse.milestones import MILESTONE_COUNTS

logger = logging.getLogger(__name__)

# The input columns that ``timeline_export`` returns; the written export includes every input column.
EXPORT_COLUMNS = (
    *exports.ID_COLUMNS,
    "batch_id",
    "shipment_number",
    "supplier_payment_terms",
    "po_created_date",
    "planned_prd",
    "plt",
)


def stage_timeline_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Compute the stage dates of every open line, write the results and return a summary per line.

    Stages are loaded from ``stage_file``, falling back to ``stage_config``, and validated before
    anything is written. Outputs are ``results`` (one JSON document per line), ``input`` (CSV),
    ``matrices`` (one table per measure) and ``errors`` (lines whose dates could not be computed).
    The JSON is gzipped if the stage count across all lines exceeds ``spark.leadline.maxPlainJsonStages``.
    """
    timeline = load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    lines_df, line_count = _materialize_and_profile(timeline.lines)
    results_df = materialize(
        exports.build_line_results(replace(timeline, lines=lines_df)), "timeline"
    )
    documents_df = exports.build_result_documents(
        results_df, timeline.graph
    ).withColumn("run_date", F.lit(run_date))

    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'timeline')}/{run_date}"
    ).writing() as path:
        run_concurrently(
            spark,
            [
                partial(
                    _write_documents,
                    documents_df,
                    line_count * len(timeline.graph.stages),
                    f"{path}/results",
                ),
                partial(csv_writer(lines_df).save, f"{path}/input"),
                partial(_write_errors, results_df, f"{path}/errors"),
                *build_matrix_write_jobs(
                    results_df, timeline.graph, f"{path}/matrices"
                ),
            ],
        )
    return exports.summarize_lines(results_df)


def stage_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Write one line-by-stage matrix per measure, with stage names as headers, and return all seven stacked."""
    timeline = load_timeline(spark, data_dir, run_date, stage_file=stage_file)
    nested_df = materialize(timeline.nested(exports.ID_COLUMNS), "timeline")
    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'matrices')}/{run_date}"
    ).writing() as path:
        run_concurrently(
            spark, build_matrix_write_jobs(nested_df, timeline.graph, path)
        )
    return exports.stack_matrices(nested_df, timeline.graph)


def timeline_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Write each line's input with one date per stage using the legacy rules, and return the main columns."""
    timeline = load_timeline(spark, data_dir, run_date, LegacyRules, stage_file)
    graph = timeline.graph
    input_columns = timeline.lines.columns
    nested_df = materialize(
        timeline.nested(input_columns, only=["final_ts"]), "timeline"
    )
    export_df = exports.input_with_final_dates(nested_df, graph, input_columns)
    replace_table(
        export_df,
        f"{resolve_output_folder(spark, output_dir, 'timeline_export')}/{run_date}",
    )
    return exports.matrix(
        nested_df, graph, "final_ts", exports.STANDARD_HEADINGS, EXPORT_COLUMNS
    )


def build_matrix_write_jobs(
    nested_df: DataFrame, graph: StageGraph, folder: str
) -> list[Callable[[], None]]:
    """Return one job per measure that writes its matrix under ``folder``."""
    headings = exports.build_stage_headings(graph)
    return [
        partial(
            exports.matrix(nested_df, graph, measure, headings).write.parquet,
            f"{folder}/{measure}",
        )
        for measure in exports.MEASURES
    ]


def _write_documents(documents: DataFrame, stage_count: int, path: str) -> None:
    """Write JSON, gzipped if large. Documents repeat the same names and descriptions, so the fastest level suffices."""
    writer = documents.write
    if stage_count > get_setting(
        documents.sparkSession, "spark.leadline.maxPlainJsonStages"
    ):
        logger.info("the results of %d stages are stored as .json.gz", stage_count)
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.json(path)


def _write_errors(results: DataFrame, path: str) -> None:
    errors_df = results.where("error IS NOT NULL").select(*exports.ID_COLUMNS, "error")
    observation = Observation()
    errors_df.observe(observation, F.expr("count(*) AS lines")).write.parquet(path)
    if error_count := observation.get["lines"]:
        logger.warning(
            "%d lines could not be dated; they are listed in %s", error_count, path
        )


def _materialize_and_profile(lines: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the lines, and log missing values per milestone. Counts are observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        lines.observe(observation, *map(F.expr, MILESTONE_COUNTS)), "stage-input"
    )
    counts = dict(observation.get)
    total = counts.pop("total_lines")
    for name, missing in counts.items():
        logger.info(
            "%s is missing on %d of %d lines (%.1f%%)",
            name,
            missing,
            total,
            100 * missing / (total or 1),
        )
    return materialized_df, total
