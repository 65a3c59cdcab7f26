from __future__ import annotations

from datetime import date
from functools import partial
from itertools import product
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from leadline.operators.concurrency import run_concurrently
from leadline.sources.csv_files import csv_reader, csv_writer
from leadline.sources.deliveries import split_into_deliveries
from leadline.sources.files import Folder
from leadline.sources.keyed_table import KeyedTable
from leadline.sources.scratch import (
    materialize,
    release,
    working_tables,
    write_and_read,
)
from leadline.sources.tables import SourceError, Tables, collect_settings
from leadline.sources.versions import (
    VersionConflict,
    Versions,
    read_current_version,
    replace_table,
)
from tests.builders import make_arrow_table, collect_by_key, rows_of, stage, table


def test_error_lists_every_invalid_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table("stage_dates", []).drop_columns("po_created_date"),
        tmp_path / "stage_dates.parquet",
    )
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "portal_log.parquet").write_text("not a table")
    with pytest.raises(SourceError) as exc_info:
        Tables.in_folder(spark, str(tmp_path)).require(
            "stage_dates", "vendor_bills", "portal_log"
        )
    for message in (
        "stage_dates lacks the column(s) po_created_date",
        "vendor_bills cannot",
        "portal_log cannot",
    ):
        assert message in str(exc_info.value)


def test_catalog_tables_are_cast_to_declared_schema(spark):
    notes_df = table(spark, "shipment_notes", {"shipment_number": "S1"})
    notes_df.withColumn(
        "row_id", notes_df.row_id.cast("string")
    ).createOrReplaceGlobalTempView("shipment_notes")
    assert rows_of(
        Tables.in_catalog(spark, "global_temp")["shipment_notes"],
        "row_id",
        "shipment_number",
    ) == [
        (1, "S1"),
    ]


def test_oversized_config_raises_instead_of_truncating(spark):
    assert len(collect_settings("rules", spark.range(5), max_rows=5)) == 5
    with pytest.raises(SourceError, match="more than 4 rows"):
        collect_settings("rules", spark.range(5), max_rows=4)


def test_cleanup_deletes_only_working_tables(spark, tmp_path):
    def exists_on_disk(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    output_df = write_and_read(spark.range(3), str(tmp_path / "own"))
    scratch_df = materialize(spark.range(3), "numbers")
    release(output_df, scratch_df.select("id"))
    Folder(spark, str(tmp_path)).remove_temporary()
    with working_tables():
        with working_tables() as retain:
            (thread_df,) = run_concurrently(
                spark, [lambda: materialize(scratch_df, "passing")]
            )
            retained_df = retain(materialize(thread_df, "result"))
        assert list(
            map(exists_on_disk, (output_df, scratch_df, thread_df, retained_df))
        ) == [True, True, False, True]
    release(scratch_df)
    assert list(map(exists_on_disk, (output_df, scratch_df, retained_df))) == [
        True,
        False,
        False,
    ]


def test_concurrent_writers_get_unique_versions_and_last_commit_is_current(
    spark, tmp_path
):
    versions = Versions(spark, str(tmp_path))
    with versions.writing("slow") as slow_dir:
        with pytest.raises(VersionConflict), versions.writing(
            "stale", after=[]
        ), versions.writing("quick") as quick_dir:
            Path(quick_dir).mkdir()
        Path(slow_dir).mkdir()
    assert versions.finished() == [
        (1, quick_dir, "quick"),
        (2, slow_dir, "slow"),
    ] and versions.unused() == [quick_dir]

    def commit(label):
        with versions.writing(label):
            barrier.wait()

    barrier = Barrier(6)
    run_concurrently(spark, (partial(commit, str(n)) for n in range(6)))
    assert [version.number for version in versions.finished()] == list(range(1, 9))


def test_writer_crash_after_claiming_version_does_not_block_next_writer(
    spark, tmp_path
):
    Folder(spark, f"{tmp_path}/claims").claim(
        "00000001", "00000001-0123abcd.claimed.done"
    )
    versions = Versions(spark, str(tmp_path))
    with versions.writing("next"):
        assert versions.finished() == []
    assert [version.label for version in versions.finished()] == ["claimed", "next"]


def test_working_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    versions = Versions(spark, table_dir)
    with pytest.raises(FileNotFoundError):
        versions.current()
    replace_table(spark.range(3), table_dir, label="first/try: 100%")
    with pytest.raises(RuntimeError), versions.writing() as path:
        spark.range(100).write.parquet(path)
        raise RuntimeError("stopped")
    assert read_current_version(spark, table_dir).count() == 3

    replace_table(spark.range(1), table_dir)
    assert read_current_version(spark, table_dir).count() == 1
    assert versions.labelled("first/try: 100%").path in versions.unused()
    assert versions.current() not in versions.unused()


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, value int", compact_after=2
    )
    assert (
        keyed_table.read().dtypes == [("id", "bigint"), ("value", "int")]
        and keyed_table.read().isEmpty()
    )
    for batch_id in (0, 1, 2, 1, 3):
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            f"load {batch_id}",
        )
    assert keyed_table.applied() == ["load 0", "load 1", "load 2", "load 3"]
    assert collect_by_key(keyed_table.read(), "id", "value") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert collect_by_key(keyed_table.read(before="load 2"), "id", "value") == {
        0: 0,
        1: 1,
        2: 1,
    }
    assert collect_by_key(
        keyed_table.read(matching=spark.range(3, 9), before="load 3"), "id", "value"
    ) == {3: 2}
    assert collect_by_key(keyed_table.rows_of("load 2"), "id", "value") == {2: 2, 3: 2}


def test_small_upsert_reads_and_compacts_only_affected_partition(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, value int", compact_after=2
    )
    keyed_table.upsert(spark.range(8000).selectExpr("id", "0 AS value"), "first load")
    single_key_df = spark.range(7, 8)
    assert (
        spark.read.parquet(
            *keyed_table.read(matching=single_key_df).inputFiles()
        ).count()
        < 1200
    )

    for value in (1, 2, 3):
        keyed_table.upsert(
            single_key_df.selectExpr("id", f"{value} AS value"), f"change {value}"
        )
    assert (
        spark.read.parquet(
            Versions(spark, str(tmp_path)).labelled("folded").path
        ).count()
        < 1200
    )
    assert len(keyed_table.superseded()) == 3
    assert not any(
        folder in file
        for folder in keyed_table.superseded()
        for file in keyed_table.read().inputFiles()
    )
    assert rows_of(keyed_table.read().groupBy("value").count()) == [(0, 7999), (3, 1)]


def test_split_into_deliveries_preserves_rows_with_extreme_and_duplicate_ids(
    spark, tmp_path
):
    ids = [(-(2**63),), (-1,), (5,), (5,), (2**63 - 1,)]
    deliveries = split_into_deliveries(
        spark.createDataFrame(ids, "id bigint"), "id", 4, str(tmp_path / "inbox")
    )
    assert len(deliveries) == 4
    assert [
        row
        for delivery in deliveries
        for row in rows_of(spark.read.parquet(delivery.path))
    ] == ids


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\r\n", "\t", "#", "制", "null"]
    texts = ["".join(parts) for parts in product(tokens, repeat=3)]
    input_df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, id int, b string"
    )
    csv_writer(input_df).save(str(tmp_path / "out"))
    loaded_df = csv_reader(spark).schema(input_df.schema).load(str(tmp_path / "out"))
    assert collect_by_key(loaded_df, "id", "a", "b") == {
        n: (text or None, text or None) for n, text in enumerate(texts)
    }
