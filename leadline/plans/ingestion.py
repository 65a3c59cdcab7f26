"""Ingestion jobs that write a run date's cleaned inputs: warehouse extracts, tracker sheets and timeline input."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE
from leadline.operators.concurrency import run_concurrently
from leadline.operators.stacking import union_by_name
from leadline.sources.schemas import SCHEMAS
from leadline.sources.scratch import resolve_output_folder, write_and_read
from leadline.sources.sheet_files import validate_sheet_folder, read_trackers
from leadline.sources.sheet_layouts import LayoutFile
from leadline.sources.sheet_rows import SheetStatus
from leadline.sources.tables import SourceError, Tables, read_table
from leadline.sources.versions import Versions, replace_table
from leadline.trackers.sheets import (
    filter_current_rows,
    mark_first_and_last,
    find_missing_daily_sheets,
    get_sheet_date,
)
from leadline.warehouse.extracts import EXTRACT_NAMES, SOURCE_TABLES, Extracts

logger = logging.getLogger(__name__)


def warehouse_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Atomically write the twelve warehouse extracts for the run date and return their written row counts."""
    tables = Tables.in_folder(spark, data_dir)
    tables.require(*SOURCE_TABLES)
    extracts = Extracts(tables)
    extracts.store_shared()
    extract_dfs = {name: getattr(extracts, name) for name in EXTRACT_NAMES}
    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'extracts')}/{run_date}"
    ).writing() as path:
        count_dfs = run_concurrently(
            spark,
            (
                partial(_write_extract, name, df, path)
                for name, df in extract_dfs.items()
            ),
        )
    return union_by_name(count_dfs)


def tracker_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the working day's cleaned tracker rows, partitioned by sheet, and warn about missing sheets."""
    tracker_df = read_table(spark, data_dir, "tracker_rows")
    for sheet in find_missing_daily_sheets(tracker_df, run_date):
        logger.warning(
            "the daily sheet %s has no rows for %s", sheet, get_sheet_date(run_date)
        )
    current_df = mark_first_and_last(filter_current_rows(tracker_df, run_date))
    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'trackers')}/{run_date}"
    ).writing() as path:
        current_df.write.partitionBy("sheet").parquet(path)
    # An empty partition value is read back as null. Sheet names are never null, so restore ''.
    return (
        spark.read.schema(current_df.schema)
        .parquet(path)
        .fillna({"sheet": ""})
        .select(*current_df.columns)
    )


def own_header_sheet_load(
    spark: SparkSession,
    sheet_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    layout_file: LayoutFile = None,
) -> DataFrame:
    """Load the working day's raw tracker sheets and return the records with non-null keys and their positions.

    ``layout_file`` defines each sheet's column headers. The rows are numbered in file order and written as the
    source table ``tracker_rows.parquet``. An invalid file raises an error naming it.
    """
    sheets = read_trackers(spark, f"{sheet_dir}/trackers", run_date, layout_file)
    missing_sheet_errors = {
        error for error in sheets.faults if error.verdict == SheetStatus.ABSENT
    }
    for error in sorted(missing_sheet_errors):
        logger.warning(
            "the daily run will miss the sheet %s: %s", error.sheet, error.detail
        )
    valid_df = sheets._replace(
        faults=set(sheets.faults) - missing_sheet_errors
    ).sound_rows()
    with Versions(
        spark, f"{resolve_output_folder(spark, output_dir, 'sheets')}/{run_date}"
    ).writing() as path:
        valid_df.select(*SCHEMAS["tracker_rows"]).write.parquet(
            f"{path}/tracker_rows.parquet"
        )
    return mark_first_and_last(
        valid_df.where("key_cell IS NOT NULL"), within="file"
    ).drop("file", "row_id")


def sheet_folder_check(
    spark: SparkSession,
    sheet_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    layout_file: LayoutFile = None,
) -> DataFrame:
    """Report the status of each sheet the daily run requires: absent, missing a column, malformed, empty or ok.

    Valid sheets include record and distinct key counts. Nothing is persisted, and files for other days are not read.
    """
    return validate_sheet_folder(spark, sheet_dir, run_date, layout_file)


def stage_input_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the milestone dates, payment flags, production lead time and incoterm of the open lines."""
    stage_input_df = Extracts(Tables.in_folder(spark, data_dir)).stage_input_extract
    return replace_table(
        stage_input_df, resolve_output_folder(spark, output_dir, "stage_input")
    )


def _write_extract(name: str, rows: DataFrame, folder: str) -> DataFrame:
    try:
        written_df = write_and_read(rows, f"{folder}/{name}")
    except Exception as error:
        raise SourceError(f"the extract {name} failed") from error
    return written_df.selectExpr(f"'{name}' AS extract_name", "count(*) AS row_count")
