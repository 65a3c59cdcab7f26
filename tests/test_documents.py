from __future__ import annotations

import csv
import logging
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from leadline.definitions import expand_definitions
from leadline.documents.packing import printed_name
from leadline.documents.queries import (
    commercial_invoice_lines,
    shipping_document_files,
    shipping_document_parties,
)
from leadline.documents.register import DocumentRegister
from leadline.documents.rendering import write_documents
from leadline.operators.concurrency import run_concurrently
from leadline.sources.versions import Versions
from leadline.warehouse.orders import open_lines
from tests.builders import (
    RUN_DATE,
    collect_by_key,
    rows_of,
    sheet_row,
    snapshot_row,
    table,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


def test_long_names_are_truncated_at_word_boundary_or_max_length(spark):
    emoji = "\N{PACKAGE}"
    expected = {
        emoji * 96: emoji * 96,
        emoji * 97: emoji * 93 + "...",
        "a" * 73 + " " + "b" * 30: "a" * 73 + " " + "b" * 19 + "...",
        "a" * 72 + "   " + "b" * 30: "a" * 72 + "...",
        emoji * 80 + " " + "b" * 11 + "-tail": emoji * 80 + " " + "b" * 11 + "-...",
        "": "",
        None: None,
    }
    names_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("name"))
    assert (
        collect_by_key(
            names_df.withColumn("printed", printed_name(F.col("name"))),
            "name",
            "printed",
        )
        == expected
    )


def test_register_continues_serials_and_is_idempotent_per_run(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "leadline")
    register_rows = [
        sheet_row("doc_register", "OLD", serial, "2025-01-02")
        for serial in ("90", "41")
    ]
    worklist_rows = [
        sheet_row("doc_worklist", batch)
        for batch in (" BATCH0000001 ", " ", "b2", "b2")
    ]
    tracker_df = table(spark, "tracker_rows", *register_rows, *worklist_rows)
    register = DocumentRegister(spark, str(tmp_path))

    expected = [
        (42, "20250615-PL-0000001-V7"),
        (43, "20250615-PL-b2-V7"),
        (44, "20250615-PL-b2-V7"),
    ]
    assert rows_of(register.issue(tracker_df, RUN_DATE), "serial", "pl_key") == expected
    assert rows_of(register.issue(tracker_df, RUN_DATE), "serial", "pl_key") == expected
    assert "4 listed, 3 succeeded, 1 failed" in caplog.text
    assert register.issue(table(spark, "tracker_rows"), date(2025, 6, 16)).isEmpty()
    register.issue(tracker_df, date(2025, 6, 17))
    assert [serial for (serial,) in rows_of(register.entries(), "serial")] == [
        41,
        42,
        43,
        44,
        45,
        46,
        47,
        90,
    ]


def test_new_worklist_on_same_day_continues_serials(spark, tmp_path):
    register = DocumentRegister(spark, str(tmp_path))

    def issue_serials(*batches, run_id=None):
        tracker_df = table(
            spark,
            "tracker_rows",
            *(sheet_row("doc_worklist", batch) for batch in batches),
        )
        return rows_of(
            register.issue(tracker_df, RUN_DATE, run_id), "serial", "batch_id"
        )

    assert issue_serials("A") == [(1, "A")]
    assert issue_serials("B", "C") == [(2, "B"), (3, "C")]
    assert issue_serials("A") == [(1, "A")]
    assert (
        issue_serials("A", run_id="reissue")
        == issue_serials("A", run_id="reissue")
        == [(4, "A")]
    )


def test_concurrent_runs_get_unique_gapless_serials(spark, tmp_path, monkeypatch):
    original_last_serial = DocumentRegister._last_serial
    read_barrier = Barrier(3, timeout=120)
    barrier_slots = iter(range(3))

    def read_last_serial_with_barrier(register, parts):
        serial = original_last_serial(register, parts)
        if next(barrier_slots, None) is not None:
            read_barrier.wait()
        return serial

    def issue_serials(*batches):
        rows = [
            sheet_row("doc_register", "OLD", "7"),
            *(sheet_row("doc_worklist", batch) for batch in batches),
        ]
        return rows_of(
            DocumentRegister(spark, str(tmp_path)).issue(
                table(spark, "tracker_rows", *rows), RUN_DATE
            ),
            "serial",
        )

    monkeypatch.setattr(DocumentRegister, "_last_serial", read_last_serial_with_barrier)
    first_run, other_run, duplicate_run = run_concurrently(
        spark, [partial(issue_serials, *batches) for batches in ("AB", "CDE", "AB")]
    )
    assert first_run == duplicate_run and sorted(first_run + other_run) == [
        (serial,) for serial in range(8, 13)
    ]
    assert rows_of(DocumentRegister(spark, str(tmp_path)).entries(), "serial") == [
        (serial,) for serial in range(7, 13)
    ]


def test_unparseable_last_serial_restarts_sequence(spark, tmp_path):
    rows = [
        sheet_row("doc_register", "A", "7"),
        sheet_row("doc_register", "B", "8a"),
        sheet_row("doc_worklist", "C"),
    ]
    issued_df = DocumentRegister(spark, str(tmp_path)).issue(
        table(spark, "tracker_rows", *rows), RUN_DATE
    )
    assert rows_of(issued_df, "serial") == [(1,)]


def test_writes_packing_list_and_invoice_to_one_file_per_batch(spark, tmp_path):
    common_fields = {
        "batch_id": "B1",
        "item_rate_eur": 1.0,
        "subsidiary_no_hierarchy": "Shop Ltd",
    }
    line_values = [
        (1, 1.5, "USD", "7 Mill", "UK"),
        (2, 2.0, "CNY", "8 Forge", "US"),
        (3, 3.0, "USD", "7 Mill", "UK"),
    ]
    lines = [
        snapshot_row(
            line=n,
            item_rate=rate,
            currency=currency,
            po_vendor=vendor,
            marketplace_header=market,
            **common_fields,
        )
        for n, rate, currency, vendor, market in line_values
    ]
    carton = {
        "units_per_carton": 4,
        "net_kg": 0.1,
        "gross_kg": 2.5,
        "volume_cbm": 0.0204,
    }
    index_df = write_documents(
        spark.sql("SELECT explode(array('B1', 'B1', '../empty')) AS batch_id"),
        open_lines(
            table(
                spark, "po_snapshots", *lines, snapshot_row(line=4, batch_id="unlisted")
            )
        ),
        table(
            spark,
            "product_master",
            {"item": "ITEM ", "product_name": 'Lamp, "large"', "hs_code_uk": "9405"},
        ),
        RUN_DATE,
        str(tmp_path),
        lines_per_part=2,
        item_cartons=table(
            spark, "item_cartons", {"item": "ITEM", "vendor_code": "7", **carton}
        ),
        party_addresses=table(
            spark,
            "party_addresses",
            address_row("seller", "7", '"Old" Mill\r\nPort'),
            address_row("buyer", "Shop Ltd", "1 Lane"),
        ),
    )
    assert rows_of(index_df, "batch_id", "line_count", "total_eur") == [
        ("../empty", 0, 0),
        ("B1", 3, Decimal(30)),
    ]
    assert rows_of(index_df, "cartons", "unmeasured_lines", "unaddressed_parties") == [
        (None, 0, 0),
        (6, 1, 1),
    ]
    files_dir = Path(Versions(spark, str(tmp_path)).current()) / "files"
    assert len(list(files_dir.glob("*/part-*"))) == 2
    (part_file,) = files_dir.glob("document=B1/part-*")
    party_rows = [
        ["Seller", "7 Mill", '"Old" Mill, Port'],
        ["Seller", "8 Forge"],
        ["Buyer", "Shop Ltd", "1 Lane"],
    ]
    line_headers = ["No.", "Order", "Line", "Item", "Description", "Quantity"]
    product_cells = ["ITEM", 'Lamp, "large"', "10"]
    measure_headers = ["Cartons", "Net kg", "Gross kg", "Volume cbm"]
    line_measures = ["3", "0.300", "7.500", "0.061"]
    total_measures = ["6", "0.600", "15.000", "0.122"]
    assert [
        [cell for cell in row if cell]
        for row in csv.reader(part_file.read_text().splitlines())
    ] == [
        ["PACKING LIST", "20250615-PL-B1-V7", "Batch", "B1", "Date", "2025-06-15"],
        *party_rows,
        [*line_headers, *measure_headers],
        ["1", "PO000001", "1", *product_cells, *line_measures],
        ["2", "PO000001", "2", *product_cells],
        ["3", "PO000001", "3", *product_cells, *line_measures],
        ["Total", "30", *total_measures],
        [
            "COMMERCIAL INVOICE",
            "20250615-CI-B1-V7",
            "Batch",
            "B1",
            "Date",
            "2025-06-15",
        ],
        *party_rows,
        [
            *line_headers,
            "Unit price",
            "Amount",
            "Currency",
            "Vendor",
            "Customs code",
            *measure_headers,
        ],
        [
            "1",
            "PO000001",
            "1",
            *product_cells,
            "1.5",
            "15.00",
            "USD",
            "7 Mill",
            "9405",
            *line_measures,
        ],
        ["2", "PO000001", "2", *product_cells, "2.0", "20.00", "CNY", "8 Forge"],
        [
            "3",
            "PO000001",
            "3",
            *product_cells,
            "3.0",
            "30.00",
            "USD",
            "7 Mill",
            "9405",
            *line_measures,
        ],
        ["Total", "20", "45.00", "USD", *total_measures],
        ["Total", "10", "20.00", "CNY"],
        ["Customs code", "Quantity", "Amount", "Currency", *measure_headers],
        ["HS 9405", "20", "45.00", "USD", *total_measures],
        ["No code", "10", "20.00", "CNY"],
        ["Incomplete", "Lines without a customs code", "1"],
        ["Incomplete", "Lines without a weight or volume", "1"],
        ["Incomplete", "Parties without an address", "1"],
    ]


def address_row(role, party_key, address):
    """Build a party_addresses row. All names and addresses in these tests are fictional."""
    return {"role": role, "party_key": party_key, "address": address}


def test_parties_are_deduplicated_and_use_first_valid_address(spark, tmp_path):
    vendors = ["7 Mill", "7 Mill & Sons", "No Number", "Nameless", "8 Forge"]
    data_dir = write_tables(
        tmp_path,
        po_snapshots=[
            snapshot_row(
                line=n,
                batch_id="B1",
                po_vendor=vendor,
                subsidiary_no_hierarchy=" 7" if n < 5 else None,
            )
            for n, vendor in enumerate(vendors, 1)
        ],
        party_addresses=[
            *(
                address_row("seller", "7", null_like)
                for null_like in (None, "", "None", " \r\n nan")
            ),
            address_row("seller", " 7 ", "Unit 2, \r\n\r\n 港区 \rNone\nPort"),
            address_row("seller", "7", "A later one"),
            address_row("seller", None, "Nobody's"),
            address_row("buyer", "7", "1 Lane"),
        ],
    )
    parties_df = shipping_document_parties(spark, data_dir)
    assert rows_of(
        parties_df, "role", "first_line_no", "line_count", "party_name", "address"
    ) == [
        ("buyer", 1, 4, " 7", "1 Lane"),
        ("buyer", 5, 1, None, None),
        ("seller", 1, 2, "7 Mill", "Unit 2, 港区, Port"),
        ("seller", 3, 1, "No Number", None),
        ("seller", 4, 1, "Nameless", None),
        ("seller", 5, 1, "8 Forge", None),
    ]


def test_documents_are_flagged_incomplete_without_carton_and_address_tables(
    spark, tmp_path
):
    sources = {
        "po_snapshots": [snapshot_row(batch_id="B1", item_rate=1.0)],
        "tracker_rows": [sheet_row("doc_worklist", "B1")],
        "product_master": [],
    }
    for name, rows in sources.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
    index_df = shipping_document_files(spark, str(tmp_path))
    assert rows_of(
        index_df,
        "line_count",
        "unpriced_lines",
        "unmeasured_lines",
        "unaddressed_parties",
    ) == [(1, 0, 1, 2)]


def export_single_batch(spark, output_dir, line_count, item_rate):
    lines_df = open_lines(
        table(
            spark,
            "po_snapshots",
            snapshot_row(batch_id="B1", item_rate=item_rate, currency="USD"),
        )
    )
    exploded_df = lines_df.withColumn(
        "line_id", F.explode(F.sequence(F.lit(1), F.lit(line_count)))
    )
    write_documents(
        spark.sql("SELECT 'B1' AS batch_id"),
        exploded_df,
        table(spark, "product_master"),
        RUN_DATE,
        str(output_dir),
    )
    (part_file,) = output_dir.rglob("document=*/part-*")
    return list(csv.reader(part_file.read_text().splitlines()))


def test_large_batch_writes_single_file_with_one_set_of_totals(spark, tmp_path):
    rows = export_single_batch(spark, tmp_path, 120_000, item_rate=0.5)
    assert [int(row[0]) for row in rows if row[0].isdigit()] == [*range(1, 120_001)] * 2
    assert [row[5:9] for row in rows if row[0] == "Total"] == [
        ["1200000", "", "", ""],
        ["1200000", "", "600000.00", "USD"],
    ]


def test_amount_overflow_error_identifies_order_line(spark, tmp_path):
    with pytest.raises(Exception, match="line PO000001 1 is 1.0E31"):
        export_single_batch(spark, tmp_path, 1, item_rate=1e30)


def test_invoice_lines_round_up_to_whole_cartons(spark, tmp_path):
    line_fields = {"batch_id": "B1", "po_vendor": "7 Vendor", "item_rate": 2.5}
    carton = {"item": " ITEM", "vendor_code": "7", "net_kg": 2.0, "gross_kg": 2.5}
    data_dir = write_tables(
        tmp_path,
        po_snapshots=[
            snapshot_row(marketplace_header="UK", **line_fields),
            snapshot_row(line=2, batch_id="B1", marketplace_header="US"),
        ],
        product_master=[
            {"item": "ITEM", "hs_code_uk": "9405", "hs_code_us": "Prohibited"}
        ],
        item_cartons=[{**carton, "units_per_carton": units} for units in (0, 4, 10)],
    )
    lines_df = commercial_invoice_lines(spark, data_dir)
    assert rows_of(
        lines_df,
        "line_no",
        "hs_code",
        "amount",
        "cartons",
        "net_kg",
        "gross_kg",
        "volume_cbm",
    ) == [
        (1, "9405", 25.0, 3, 6.0, 7.5, None),
        (2, None, None, None, None, None, None),
    ]


def test_each_worklist_batch_gets_one_file_with_all_lines(spark, small_dir, tmp_path):
    index_df = shipping_document_files(spark, small_dir, str(tmp_path))
    totals_sql = """SELECT batch_id, pl_key, count(line_no) AS line_count,
                       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
                FROM (SELECT DISTINCT batch_id, pl_key FROM shipping_document_run)
                LEFT JOIN packing_list_lines USING (batch_id) GROUP BY ALL"""
    assert_same_rows(
        index_df.select("batch_id", "pl_key", "line_count", "total_quantity"),
        run_sql(expand_definitions(totals_sql), small_dir),
    )
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.rglob("document=*/part-*")
    )
    assert partition_dirs == [
        f"document={name}" for (name,) in rows_of(index_df, "document")
    ]
