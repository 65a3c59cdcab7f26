"""The daily pipeline that builds and publishes the open-lines table from source tables and sheets."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.history.statuses import HISTORY_COLUMNS
from leadline.lateness.overrides import file_rules
from leadline.lateness.view import with_days_late
from leadline.operators.concurrency import run_concurrently
from leadline.plans import publishing
from leadline.report.layout import SOURCE_TABLES, delivery_report
from leadline.report.topics import ReportInputs
from leadline.sources.dated_table import DatedTable
from leadline.sources.line_tables import read_step, write_step
from leadline.sources.scratch import Writer, resolve_output_folder, write_and_read
from leadline.sources.sheet_files import with_exported_sheets
from leadline.sources.sheet_layouts import LayoutFile
from leadline.sources.tables import Tables
from leadline.sources.versions import Versions, replace_table
from leadline.timeline.loading import StageFile, select_rule_set, load_stage_graph
from leadline.timeline.propagation import Timeline

logger = logging.getLogger(__name__)

PUBLISHED_COLUMNS = """
    document_number line_id line_ref po_vendor batch_id shipment_number pending_units pending_value estimated_delivery
    status_code sub_code sub_status reporting_status blocker contact final_team delay_days overdue_days days days_bucket
""".split()


def daily_delivery_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
    resume: bool = False,
    sheet_dir: str | None = None,
    export: bool = False,
    layout_file: LayoutFile = None,
    rules_file: Path | str | None = None,
) -> DataFrame:
    """Publish each open line's status, blocker, owner and days late, and return the published table.

    With ``sheet_dir``, the manually maintained sheets are read from exported files using the headers in
    ``layout_file``. With ``export``, the full report is also written as CSV and returned instead. A ``rules_file``
    replaces the overrides sheet.
    """
    tables = Tables.in_folder(spark, data_dir)
    tables = (
        with_exported_sheets(tables, sheet_dir, run_date, layout_file)
        if sheet_dir
        else tables
    )
    return run_day(
        tables,
        resolve_output_folder(spark, output_dir, "daily"),
        run_date,
        stage_file,
        resume,
        export,
        rules_file,
    )


def daily_run_from_exports(
    spark: SparkSession,
    catalog: str,
    sheet_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
    resume: bool = False,
    layout_file: LayoutFile = None,
    rules_file: Path | str | None = None,
) -> DataFrame:
    """Run the production daily pipeline: read catalog tables and exported sheets, and write the full CSV export.

    A missing or invalid table, sheet or file raises an error naming it before anything is written.
    """
    tables = with_exported_sheets(
        Tables.in_catalog(spark, catalog), sheet_dir, run_date, layout_file
    )
    folder = resolve_output_folder(spark, output_dir, "daily")
    return run_day(
        tables, folder, run_date, stage_file, resume, export=True, rules_file=rules_file
    )


def daily_run_with_rules(
    spark: SparkSession,
    data_dir: str,
    rules_file: Path | str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
    resume: bool = False,
) -> DataFrame:
    """Run the daily pipeline with a rules file and return the export, including columns the rules modify or add.

    The file can be any length and replaces the overrides sheet; see ``overrides.file_rules`` for its format.
    """
    tables = Tables.in_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "daily")
    return run_day(
        tables, folder, run_date, stage_file, resume, export=True, rules_file=rules_file
    )


def run_day(
    tables: Tables,
    folder: str,
    run_date: date,
    stage_file: StageFile = None,
    resume: bool = False,
    export: bool = False,
    rules_file: Path | str | None = None,
) -> DataFrame:
    """Write the shared extracts, ``stage_input``, ``timeline``, ``report`` and ``days_late`` under
    ``<folder>/<run date>``. Once those succeed, replace ``<folder>/export`` (if requested), the run date's partition of
    ``<folder>/history``, and ``<folder>/published``.

    An interrupted run is safe to retry. With ``resume``, steps completed by the interrupted
    attempt are reused; use it only if the sources have not changed since.
    """
    tables.require(*SOURCE_TABLES, "stage_dates")
    graph = load_stage_graph(tables, stage_file)
    rules = file_rules(tables.spark, rules_file) if rules_file else None
    attempt = _RunAttempt(tables.spark, folder, run_date, resume)
    inputs = ReportInputs(tables, run_date).store_shared(
        lambda rows, name: attempt.step(name, lambda: rows)
    )

    def compute_timeline() -> Timeline:
        lines_df = attempt.step(
            "stage_input", lambda: inputs.extracts.stage_input_extract
        )
        stage_timeline = Timeline(
            lines_df, graph, select_rule_set(stage_file)(run_date)
        )
        attempt.step("timeline", stage_timeline.rows, write_and_read)
        return stage_timeline

    report_df, timeline = run_concurrently(
        tables.spark,
        [
            lambda: attempt.step("report", lambda: delivery_report(inputs)),
            compute_timeline,
        ],
    )
    days_late_df = attempt.step(
        "days_late",
        lambda: with_days_late(report_df, timeline, inputs.mappings, rules),
        write_and_read,
    )
    export_df = publishing.publish(days_late_df, f"{folder}/export") if export else None
    DatedTable(tables.spark, f"{folder}/history").replace(
        run_date, days_late_df.select(*HISTORY_COLUMNS)
    )
    published_df = attempt.publish(days_late_df.select(*PUBLISHED_COLUMNS))
    return export_df if export else published_df


class _RunAttempt:
    """A single attempt for a run date. Outputs are labelled with its name to keep attempts isolated."""

    def __init__(
        self, spark: SparkSession, folder: str, run_date: date, resume: bool
    ) -> None:
        self._spark = spark
        self._steps_folder = f"{folder}/{run_date}"
        self._published = Versions(spark, f"{folder}/published")
        attempts = Versions(spark, f"{self._steps_folder}/attempts")
        previous_attempts = attempts.finished()
        if (
            resume
            and previous_attempts
            and not self._published.labelled(previous_attempts[-1].label)
        ):
            self._name = previous_attempts[-1].label
        else:
            self._name = f"{run_date}-{uuid.uuid4().hex[:8]}"
            with attempts.writing(self._name):
                logger.info("starting attempt %s", self._name)

    def step(
        self, name: str, compute: Callable[[], DataFrame], write: Writer = write_step
    ) -> DataFrame:
        versions = Versions(self._spark, f"{self._steps_folder}/{name}")
        existing_version = versions.labelled(self._name)
        logger.info("%s step %s", "reusing" if existing_version else "running", name)
        if existing_version:
            return read_step(self._spark, existing_version.path)
        with versions.writing(self._name) as path:
            return write(compute(), path)

    def publish(self, rows: DataFrame) -> DataFrame:
        return replace_table(rows, self._published.folder, self._name)
