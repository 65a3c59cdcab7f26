"""Tests for end-to-end job outputs and their behaviour on reruns, failures and invalid input."""

from __future__ import annotations

import json
import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from leadline import cli
from leadline.definitions import get_definition_sql
from leadline.plans import daily_run, days_late, ingestion, timeline_run, workflow_trial
from leadline.plans.publishing import publish, report_publish
from leadline.sources.tables import SourceError
from leadline.sources.versions import Versions, read_current_version
from leadline.timeline.exports import MEASURES
from leadline.timeline.graph import StageGraphError
from leadline.warehouse.extracts import EXTRACT_NAMES
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    milestone_row,
    rows_of,
    sheet_row,
    snapshot_row,
    stage,
    write_tables,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def two_lines_dir(spark, tmp_path_factory):
    """Two order lines on compliance hold (only the first has milestone dates) and a rule on a nonexistent column."""
    return write_tables(
        tmp_path_factory.mktemp("two-lines"),
        po_snapshots=[snapshot_row(line=1), snapshot_row(line=2)],
        stage_dates=[
            milestone_row(
                line=1,
                po_created_date=at("2025-06-01"),
                po_approval_date=at("2025-06-08"),
            )
        ],
        stage_config=[
            stage(
                "01", "po_created_date", lead_days=2, actual_field="po_approval_date"
            ),
            stage("B", "01"),
        ],
        stage_formulas=[
            {
                "stage_id": "B",
                "stage_name": "Cleared",
                "fallback_formula": "po_created_date + 2",
            }
        ],
        mapping_rows=[
            sheet_row(
                "overrides",
                "B",
                "Unseen",
                conditions=[{"col": "milestone_batch_id", "op": "=="}],
            )
        ],
        tracker_rows=[
            sheet_row("prd", "K", "late", sheet_date=date(2025, 6, 13)),
            sheet_row("qc", "K"),
        ],
    )


def stop(*_):
    raise RuntimeError("stopped")


def test_failed_daily_run_publishes_nothing_and_can_resume(
    spark, two_lines_dir, tmp_path, monkeypatch
):
    def run_daily_job(**options):
        published_df = daily_run.daily_delivery_run(
            spark, two_lines_dir, str(tmp_path), **options
        )
        return rows_of(published_df, "line_id", "status_code", "days", "days_bucket")

    def count_versions():
        folders = [
            f"{RUN_DATE}/{step}"
            for step in ("stage_input", "timeline", "report", "days_late")
        ] + ["published"]
        return [
            len(Versions(spark, f"{tmp_path}/daily/{folder}").finished())
            for folder in folders
        ]

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(daily_run, "with_days_late", stop)
        run_daily_job()
    assert count_versions() == [1, 1, 1, 0, 0]

    expected = [(1, "B", "7", "04-08"), (2, "B", "NA", "NA")]
    assert run_daily_job(resume=True) == expected
    assert count_versions() == [1, 1, 1, 1, 1]
    assert run_daily_job(resume=True) == expected
    assert count_versions() == [2, 2, 2, 2, 2]


@pytest.mark.parametrize(
    "job", [daily_run.daily_delivery_run, ingestion.warehouse_extract]
)
def test_missing_table_fails_before_writing_output(spark, tmp_path, job):
    with pytest.raises(SourceError, match="vendor_bills cannot be read"):
        job(spark, str(tmp_path / "nothing"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_timeline_run_rejects_cycle_before_writing_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", stage_config=[stage("01", "02"), stage("02", "01")]
    )
    with pytest.raises(StageGraphError):
        timeline_run.stage_timeline_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_extracts_are_counted_and_replaced_per_run_date(spark, small_dir, tmp_path):
    def get_row_counts(data_dir, run_date):
        return collect_by_key(
            ingestion.warehouse_extract(spark, data_dir, str(tmp_path), run_date),
            "extract_name",
            "row_count",
        )

    expected = {
        name: run_sql(get_definition_sql(name), small_dir).num_rows
        for name in EXTRACT_NAMES
    }
    assert get_row_counts(small_dir, date(2025, 6, 14)) == expected
    assert get_row_counts(write_tables(tmp_path / "empty"), RUN_DATE) == dict.fromkeys(
        EXTRACT_NAMES, 0
    )
    previous_day_dir = Versions(spark, f"{tmp_path}/extracts/2025-06-14").current()
    assert (
        spark.read.parquet(f"{previous_day_dir}/open_order_lines").count()
        == expected["open_order_lines"]
    )


def test_tracker_ingest_partitions_by_sheet_and_logs_missing_sheets(
    spark, two_lines_dir, tmp_path, caplog
):
    ingestion.tracker_ingest(spark, two_lines_dir, str(tmp_path))
    version_dir = Path(Versions(spark, f"{tmp_path}/trackers/{RUN_DATE}").current())
    assert sorted(path.name for path in version_dir.glob("sheet=*")) == [
        "sheet=prd",
        "sheet=qc",
    ]
    assert (
        "sheet g4 has no rows for 2025-06-13" in caplog.text
        and "sheet prd" not in caplog.text
    )


def test_timeline_run_writes_documents_input_and_matrices(
    spark, two_lines_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "leadline")
    timeline_run.stage_timeline_run(spark, two_lines_dir, str(tmp_path))
    version_dir = Path(Versions(spark, f"{tmp_path}/timeline/{RUN_DATE}").current())

    (document,) = [
        json.loads(line)
        for path in version_dir.glob("results/*.json")
        for line in path.read_text().splitlines()
    ]
    assert document["summary"]["total_delay_days"] == 5
    assert document["stages"]["B"]["process_flow"]["name"] == "Stage B"
    assert [
        (entry["source"], entry["method"])
        for entry in document["stages"]["B"]["dependencies"]
    ] == [
        ("01", "Actual"),
    ]
    assert (
        spark.read.csv(str(version_dir / "input"), header=True).first().line_ref
        == "PO000001ITEM1"
    )
    assert {path.name for path in (version_dir / "matrices").iterdir()} == set(MEASURES)
    assert rows_of(
        spark.read.parquet(str(version_dir / "matrices/delay_days")),
        "Stage 01",
        "Stage B",
    ) == [(5, None)]
    assert spark.read.parquet(str(version_dir / "errors")).isEmpty()
    assert "pi_payment_date is missing on 1 of 1 lines" in caplog.text


def test_days_late_job_writes_three_tables_with_same_order_lines(
    spark, two_lines_dir, tmp_path
):
    days_late.days_late_view(spark, two_lines_dir, str(tmp_path))
    version_dir = Versions(spark, f"{tmp_path}/days_late/{RUN_DATE}").current()
    merged_df, delays_df, buckets_df = (
        spark.read.parquet(f"{version_dir}/{name}")
        for name in ("merged", "with_delays", "day_buckets")
    )
    assert rows_of(merged_df, "line_id", "po_created_date") == [
        (1, at("2025-06-01")),
        (2, None),
    ]
    assert set(merged_df.columns) < set(delays_df.columns)
    assert (
        rows_of(delays_df, "line_id", "overdue_days")
        == rows_of(buckets_df, "line_id", "overdue_days")
        == [
            (1, 7),
            (2, None),
        ]
    )


def test_all_jobs_produce_same_buckets_with_custom_workflow(
    spark, two_lines_dir, tmp_path
):
    options = {
        "output_dir": str(tmp_path),
        "stage_file": f"{two_lines_dir}/stage_formulas.parquet",
    }
    trial_df = workflow_trial.custom_workflow_run(spark, two_lines_dir, str(tmp_path))
    version_dir = Versions(spark, f"{tmp_path}/custom_workflow/{RUN_DATE}").current()
    results = [
        daily_run.daily_delivery_run(spark, two_lines_dir, export=True, **options),
        read_current_version(spark, f"{tmp_path}/daily/published"),
        days_late.days_late_view(spark, two_lines_dir, **options),
        report_publish(spark, two_lines_dir, **options),
        spark.read.parquet(f"{version_dir}/days_late"),
        spark.read.csv(
            Versions(spark, f"{version_dir}/export").current(),
            header=True,
            inferSchema=True,
        ),
    ]
    assert [rows_of(df, "line_id", "days_bucket") for df in results] == [
        [(1, "09-15"), (2, "NA")]
    ] * len(results)
    assert rows_of(
        trial_df,
        "line_id",
        "overdue_days",
        "standard_bucket",
        "overdue_shift",
        "bucket_changed",
    ) == [
        (1, 12, "04-08", 5, True),
        (2, None, "NA", None, False),
    ]
    assert rows_of(
        spark.read.parquet(f"{version_dir}/input_with_dates"), "Cleared_Date"
    ) == [(date(2025, 6, 3),)]
    assert rows_of(spark.read.parquet(f"{version_dir}/matrices/method"), "Cleared") == [
        ("Projected",)
    ]


def test_publish_formats_values_and_replaces_export_atomically(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    publish(spark.range(50).selectExpr("CAST(id AS STRING) AS status_code"), export_dir)
    report_df = spark.sql(
        """SELECT '01' AS status_code, '' AS contact, TIMESTAMP_NTZ '2025-06-01 23:59:00' AS prd,
                                 1.005D AS item_rate_eur, -2.675D AS pending_value"""
    )
    assert rows_of(publish(report_df, export_dir)) == [
        ("01", None, "01.06.2025", Decimal("1.01"), Decimal("-2.68"))
    ]

    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).selectExpr(
                "IF(id = 5, raise_error('stopped'), 'x') AS status_code"
            ),
            export_dir,
        )
    with pytest.raises(Exception, match="pending_value of line PO1 is 1.0E30"):
        publish(
            spark.sql("SELECT 'PO1' AS document_number, 1e30 AS pending_value"),
            export_dir,
        )
    assert rows_of(
        spark.read.csv(Versions(spark, export_dir).current(), header=True),
        "status_code",
    ) == [("01",)]


def test_cli_lists_and_runs_jobs(spark, two_lines_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "daily_delivery_run" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "stage_timeline",
            "--input",
            two_lines_dir,
            "--output",
            str(tmp_path),
            "--run-date",
            "2025-06-01",
        ]
    )
    assert collect_by_key(
        read_current_version(spark, f"{tmp_path}/stage_timeline"), "stage_id", "status"
    ) == {
        "01": "Historic",
        "B": "Active",
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing"], "no job"),
        (["open_order_lines", "--resume"], "does not take"),
        (["daily_run_from_exports"], "does not take --input"),
        (["daily_delivery_run", "--sheets", "nowhere"], "nowhere/trackers"),
        (["open_order_lines"], "cannot be read"),
    ],
)
def test_cli_reports_invalid_arguments(spark, tmp_path, capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", str(tmp_path)])
    assert message in capsys.readouterr().err


def test_timeline_run_profiles_empty_input(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "leadline")
    assert timeline_run.stage_timeline_run(
        spark, write_tables(tmp_path, stage_config=[stage("01")])
    ).isEmpty()
    assert "pi_payment_date is missing on 0 of 0 lines" in caplog.text
