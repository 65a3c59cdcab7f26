"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from leadline.catalog import JOBS
from leadline.sources.scratch import materialize
from leadline.timeline.loading import load_timeline
from leadline.timeline.propagation import Timeline
from leadline.timeline.rules import RULE_SETS
from tests.builders import RUN_DATE, physical_plan, settings

# The JVM interprets methods above this bytecode size and never JIT-compiles them.
JIT_METHOD_LIMIT = 8000


@pytest.mark.parametrize(
    "job", ["weekly_backlog_history", "blocker_ageing", "stage_slack"]
)
def test_jobs_need_no_broadcast_cross_join_python_udf_or_single_partition(
    spark, small_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(JOBS[job](spark, small_dir))
    assert not re.findall(
        "Broadcast|Cartesian|NestedLoop|EvalPython|SinglePartition", plan
    )


def test_query_prunes_columns_and_pushes_down_sheet_filter(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(JOBS["line_payment_status"](spark, small_dir))
    assert plan.count("FileScan") == 2
    assert "EqualTo(sheet,payrun)" in plan
    assert not re.findall("ReadSchema: .*(?:po_vendor|note)", plan)


def test_daily_run_avoids_redundant_history_table_scans(spark, small_dir, monkeypatch):
    plans = []

    def with_plan_capture(write):
        def capture_plan_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return capture_plan_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        JOBS["daily_delivery_run"](spark, small_dir)
    scan_counts = Counter(re.findall(r"/(\w+)\.parquet\]", "".join(plans)))
    assert (scan_counts["tracker_rows"], scan_counts["po_snapshots"]) == (1, 4)


@pytest.mark.parametrize("rules", RULE_SETS.values())
def test_timeline_has_no_shuffle_and_codegen_stays_under_jit_limit(
    spark, small_dir, rules
):
    timeline = load_timeline(spark, small_dir, RUN_DATE)
    timeline_df = Timeline(
        materialize(timeline.lines, "stage-input"), timeline.graph, rules(RUN_DATE)
    ).rows()
    assert "Exchange" not in physical_plan(timeline_df)
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        timeline_df._jdf.queryExecution(), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_METHOD_LIMIT
    )
