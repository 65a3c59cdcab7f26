"""Publish the report as a flat CSV export for spreadsheets and dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadline.domain import DEFAULT_RUN_DATE, LINE_KEY
from leadline.functions.sql import alias_expressions, cast_money, quoted
from leadline.lateness.view import with_days_late
from leadline.report.layout import delivery_report
from leadline.report.topics import ReportInputs
from leadline.sources.csv_files import csv_reader, csv_writer
from leadline.sources.scratch import resolve_output_folder
from leadline.sources.versions import Versions
from leadline.timeline.loading import StageFile, build_timeline

# Date columns are formatted as dd.MM.yyyy, and amount columns with two decimal places.
DATE_COLUMNS = (
    "date_created",
    "first_prd",
    "prd",
    "planned_prd",
    "confirmed_crd",
    "quality_control_date",
)
AMOUNT_COLUMNS = ("item_rate_eur", "pending_units", "pending_value")

HEADLINE_COLUMNS = (
    *LINE_KEY,
    "po_vendor",
    "scm_po_scm_memo",
    *DATE_COLUMNS,
    *AMOUNT_COLUMNS,
    "status_code",
    "sub_code",
    "blocker",
    "contact",
    "days_bucket",
)


def publish(report_df: DataFrame, folder: str) -> DataFrame:
    """Write the report as the current export in ``folder`` and read it back. Empty strings are read as null.

    An amount that cannot be formatted raises an error identifying it, and the previous export stays current. Date and
    amount columns that rules have converted to strings are written as is.
    """
    column_exprs = {name: quoted(name) for name in report_df.columns}
    non_string_columns = {name for name, dtype in report_df.dtypes if dtype != "string"}
    column_exprs.update(
        {
            name: f"date_format(CAST({name} AS DATE), 'dd.MM.yyyy')"
            for name in non_string_columns & set(DATE_COLUMNS)
        }
    )
    line_label = f"concat_ws(' ', {', '.join(["'line'", *(name for name in LINE_KEY if name in column_exprs)])})"
    column_exprs.update(
        {
            name: cast_money(name, line_label)
            for name in non_string_columns & set(AMOUNT_COLUMNS)
        }
    )
    export_df = report_df.selectExpr(*alias_expressions(column_exprs))
    with Versions(report_df.sparkSession, folder).writing() as path:
        csv_writer(export_df).save(path)
    return (
        csv_reader(report_df.sparkSession)
        .schema(export_df.schema)
        .load(path, mode="FAILFAST")
    )


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stage_file: StageFile = None,
) -> DataFrame:
    """Replace the export with the full report and its days-late bucket, and return the headline columns."""
    inputs = ReportInputs.in_folder(spark, data_dir, run_date).store_shared()
    timeline = build_timeline(inputs.extracts, run_date, stage_file=stage_file)
    report_df = delivery_report(inputs)
    export_df = with_days_late(report_df, timeline, inputs.mappings).select(
        *report_df.columns, "days_bucket"
    )
    return publish(
        export_df, resolve_output_folder(spark, output_dir, "export")
    ).select(*HEADLINE_COLUMNS)
