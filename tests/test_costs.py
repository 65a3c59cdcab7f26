"""Test that the runtime, memory and disk optimizations for large jobs are applied and do not change results."""

from __future__ import annotations

import gzip
import re
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from leadline.catalog import JOBS
from leadline.domain import LINE_KEY
from leadline.operators.sieve import mark_candidates
from leadline.sources.deliveries import split_into_deliveries
from leadline.sources.scratch import materialize
from leadline.sources.tables import Tables
from leadline.sources.text_files import write_text_files
from leadline.timeline.loading import load_timeline
from leadline.timeline.propagation import Timeline
from leadline.warehouse import orders
from tests.builders import (
    RUN_DATE,
    at,
    milestone_row,
    physical_plan,
    rows_of,
    settings,
    sheet_row,
    snapshot_row,
    stage,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("one-open-line"),
        po_snapshots=[
            snapshot_row(line=1, batch_id="B1"),
            snapshot_row(line=2, final_status="Closed"),
        ],
        stage_dates=[milestone_row(line=1, po_created_date=at("2025-06-01"))],
        stage_config=[stage("B", "po_created_date", lead_days=2)],
        stage_formulas=[
            {
                "stage_id": "B",
                "stage_name": "Cleared",
                "fallback_formula": "po_created_date + 2",
            }
        ],
        tracker_rows=[sheet_row("doc_worklist", "B1")],
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        dfs_by_path[path] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return dfs_by_path


def max_codegen_method_size(df):
    """Return the largest generated method's size in bytes. The JVM does not JIT-compile methods over 8000 bytes."""
    code = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def load_materialized_timeline(spark, data_dir):
    timeline = load_timeline(spark, data_dir, RUN_DATE)
    return Timeline(
        materialize(timeline.lines, "stage-input"), timeline.graph, timeline.rules
    )


def test_timeline_with_join_key_stays_under_jit_method_limit(spark, tmp_path):
    stages = [
        stage(f"s{n}", f"s{n - 1}" if n else "po_created_date", lead_days=1)
        for n in range(30)
    ]
    milestone = milestone_row(po_created_date=at("2025-05-01"))
    folder = write_tables(
        tmp_path,
        po_snapshots=[snapshot_row()],
        stage_dates=[milestone],
        stage_config=stages,
    )
    dates = (
        load_materialized_timeline(spark, folder)
        .facts(join_key=LINE_KEY)
        .select(*LINE_KEY, "stages.target")
    )
    assert max_codegen_method_size(dates) < 8000
    assert dates.first().target[-1] == at("2025-05-31")


def test_large_timeline_output_is_gzipped_with_identical_content(
    spark, data_dir, tmp_path
):
    JOBS["stage_timeline_run"](spark, data_dir, f"{tmp_path}/few")
    with settings(spark, {"spark.leadline.maxPlainJsonStages": "0"}):
        JOBS["stage_timeline_run"](spark, data_dir, f"{tmp_path}/many")
    plain = b"".join(
        path.read_bytes() for path in tmp_path.glob("few/**/results/*.json")
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("many/**/results/part-*")
    )
    assert plain.count(b"\n") == 1 and decompressed == plain


def test_required_tables_are_loaded_concurrently(spark):
    barrier = threading.Barrier(2, timeout=20)

    def load(name):
        barrier.wait()
        return spark.range(len(name))

    tables = Tables(spark, load)
    tables.require("trackers", "rules", "rules")
    assert (tables["trackers"].count(), tables["rules"].count()) == (8, 5)


def test_custom_workflow_materializes_only_exported_stage_fields(
    spark, data_dir, tmp_path, written
):
    result = JOBS["custom_workflow_run"](spark, data_dir, str(tmp_path))
    (stages_df,) = [df for df in written.values() if "stages" in df.columns]
    matrices = {Path(path).name for path in written if "/matrices/" in path}
    assert (
        len(matrices) == 7
        and set(stages_df.schema["stages"].dataType.elementType.names) == matrices
    )
    assert rows_of(result, "line_id", "overdue_days", "overdue_shift") == [(1, 12, 0)]


def test_warehouse_extract_prefilters_history_before_sorting(spark, data_dir, written):
    JOBS["warehouse_extract"](spark, data_dir)
    (open_lines_df,) = [
        df for path, df in written.items() if "leadline-open_order_lines" in path
    ]
    assert "xxhash64" in physical_plan(open_lines_df).partition("Partial")[2]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_saturated_and_sparse_prefilters_match_unfiltered_results(
    spark, monkeypatch, words
):
    history = [
        snapshot_row(f"PO{n // 2}", n, f"2025-06-0{day}", quantity=day)
        for n in range(300)
        for day in (1, 2, 3)
    ]
    history += [
        snapshot_row(f"PO{n // 2}", n, f"2025-06-0{3 + n % 2}", final_status="Closed")
        for n in range(0, 300, 3)
    ]
    history += [
        snapshot_row("OPEN", None),
        snapshot_row("SHUT", None),
        snapshot_row("SHUT", None, "2025-06-02", quantity=0),
    ]
    base_snapshots = table(
        spark, "po_snapshots", *history, snapshot_row(None), snapshot_row(" ")
    )
    snapshots = base_snapshots.union(base_snapshots)
    line_ends = materialize(orders.line_ends(snapshots), "ends")
    monkeypatch.setattr(
        orders, "mark_candidates", lambda *args: mark_candidates(*args, words=words)
    )
    prefiltered = orders.open_lines(snapshots, line_ends).collect()
    assert len(prefiltered) == 251 and set(prefiltered) == set(
        orders.open_lines(snapshots).collect()
    )
    expected = orders.get_keys_open_on_last_day(snapshots, ["document_number"])
    assert set(orders.get_open_orders(line_ends).collect()) == set(expected.collect())


def test_open_order_lines_prefilters_history_before_sorting(spark, data_dir):
    open_lines_df = JOBS["open_order_lines"](spark, data_dir)
    assert "xxhash64" in physical_plan(open_lines_df).partition("Partial")[2]
    assert rows_of(open_lines_df, "line_id", "pending_units") == [(1, 10)]


def test_shipping_documents_write_exactly_one_file_per_batch(spark, data_dir, tmp_path):
    JOBS["shipping_document_files"](spark, data_dir, str(tmp_path))
    (file,) = tmp_path.rglob("document=B1/*")
    assert file.read_text().startswith('"PACKING LIST"')


def test_text_files_match_spark_writer_byte_for_byte(spark, tmp_path):
    def read_partitions(folder):
        return {
            path.parent.name: path.read_bytes()
            for path in (tmp_path / folder).glob("*/part-*")
        }

    lines = spark.range(0, 12, numPartitions=2).selectExpr(
        "string(id DIV 3) AS name", r"id || ' 制\r\n' AS text"
    )
    lines.write.partitionBy("name").text(f"{tmp_path}/spark")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_text_files(lines, f"{tmp_path}/our 100%")
    assert len(read_partitions("spark")) == 4 and read_partitions(
        "our 100%"
    ) == read_partitions("spark")
    with pytest.raises(FileExistsError):
        write_text_files(lines, f"{tmp_path}/spark")


def test_deliveries_are_split_without_sorting(spark, tmp_path, written):
    df = spark.createDataFrame([(0,), (1,), (39,), (None,)], "id bigint")
    deliveries = split_into_deliveries(df, "id", 4, f"{tmp_path}/inbox")
    assert [delivery.name for delivery in deliveries] == [
        "0_to_9_of_4",
        "30_to_39_of_4",
    ]
    assert [rows_of(written[delivery.path]) for delivery in deliveries] == [
        [(0,), (1,)],
        [(39,)],
    ]
    assert spark.read.parquet(f"{tmp_path}/inbox").count() == 4
