"""Tests for loading and validating sheet exports. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import date
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from leadline.plans.daily_run import daily_run_from_exports
from leadline.plans.ingestion import own_header_sheet_load, sheet_folder_check
from leadline.sources import csv_records
from leadline.sources.csv_dialects import SEPARATORS
from leadline.sources.csv_records import build_cells_expr, read_records
from leadline.sources.rule_files import read_rule_file
from leadline.sources.schemas import SCHEMAS
from leadline.sources.sheet_files import load_mapping_files, load_tracker_files
from leadline.sources.sheet_layouts import (
    EXAMPLE_LAYOUT,
    load_mapping_layouts,
    load_tracker_layouts,
)
from leadline.sources.tables import SourceError, read_table
from leadline.sources.versions import Versions
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    milestone_row,
    rows_of,
    settings,
    snapshot_row,
    stage,
    write_tables,
)

HEADER = "row_id,key_cell,main_cell,side_cell,note"
FRIDAY = "2025-06-13"
RULE = {
    "row_id": 2,
    "key_cell": "08",
    "main_cell": None,
    "conditions": [{"col": "plt", "op": ">", "val": 30}],
}


def export(base_dir, sheet, sheet_date, *lines, name="export.csv", line_ends=("\r\n",)):
    path = (
        base_dir
        / f"sheet={sheet}"
        / (f"sheet_date={sheet_date}" if sheet_date else "")
        / name
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(line + ending for line, ending in zip(lines, cycle(line_ends)))
    path.write_bytes(
        text.encode("utf-8-sig", errors="surrogateescape") if lines else b""
    )


def write_empty_sheets(base_dir, layout_file=None, without=()):
    """Write a header-only CSV for each required sheet not in `without`, plus an empty list of override rules."""
    for subdir, layouts in (
        ("trackers", load_tracker_layouts(layout_file)),
        ("mappings", load_mapping_layouts(layout_file)),
    ):
        for sheet in set(layouts.required()) - set(without):
            sheet_date = (
                None
                if subdir == "mappings"
                else FRIDAY if layouts[sheet].is_daily else "undated"
            )
            export(
                base_dir / subdir,
                sheet,
                sheet_date,
                ",".join(layouts[sheet].headers.values()),
            )
    (base_dir / "overrides.json").write_text("[]")


def test_reads_multiline_records_across_split_boundaries(spark, tmp_path, monkeypatch):
    rng, tokens = random.Random(1), [
        *'"",,\n\n\r \\#\0制\ufeff\ufffe\uffff0',
        "\r\n",
        "word",
        "\n" * 40,
    ]
    rows = [
        ["first"] * 3,
        *(
            ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(3)]
            for _ in range(900)
        ),
    ]
    rows[400][1] = "a cell over several splits\n" * 300
    with (tmp_path / "a [big] one.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows(rows)
    materialized_dfs = []
    monkeypatch.setattr(csv_records, "release", materialized_dfs.append)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        records_df = read_records(spark, [str(tmp_path / "a [big] one.csv")])
    assert materialized_dfs[0].select("split").distinct().count() > 20
    actual = rows_of(records_df.select("record_no", F.expr(build_cells_expr([3]))))
    assert actual == [
        (record_no, [cell or None for cell in row])
        for record_no, row in enumerate(rows, 1)
    ]


def test_unclosed_quote_does_not_buffer_rest_of_file(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 1000)
    records_df = read_records(spark, [str(tmp_path / "open.csv")], max_record_bytes=500)
    assert rows_of(records_df, "record_no", "text", "width") == [
        (1, "a,b", 2),
        (2, '1,"open', None),
    ]


def test_load_strips_titles_headers_and_bom(spark, tmp_path):
    export(
        tmp_path,
        "prd",
        FRIDAY,
        "2025",
        HEADER,
        '1, K ,"a, ""b""\r\nc\nd",NA,0',
        "",
        '2,row_id,"",,制',
        ",,",
    )
    export(
        tmp_path,
        "01",
        "undated",
        '"note",extra,side_cell,main_cell,key_cell,row_id',
        "n,x,s,m,k,3",
        name="a b.csv",
    )
    assert rows_of(load_tracker_files(spark, str(tmp_path))) == [
        (1, "prd", date(2025, 6, 13), " K ", 'a, "b"\r\nc\nd', "NA", "0"),
        (2, "prd", date(2025, 6, 13), "row_id", None, None, "制"),
        (3, "01", None, "k", "m", "s", "n"),
    ]


def test_load_error_lists_every_malformed_file(spark, tmp_path):
    errors_by_record = {
        "one,k,m,s,n": "has the unreadable row_id one",
        ",k,m,s,n": "has no row_id",
        "2,k,m,s,n,surplus": "is wider than the header",
        "2,k2,blo": "is cut off after 3 of 5 cells",
        '2,k,"never closed,s,n': "has a stray quote",
        "2,k,m,s\r4,k": "has a stray quote or line break",
        "2,k,m,s,caf\udce9": "is not UTF-8",
    }
    for n, record in enumerate(errors_by_record):
        export(tmp_path, f"s{n}", "undated", HEADER, "1,k,m,s,n", record, "3,k,m,s,n")
    export(tmp_path, "narrow", "undated", "row_id,key_cell,main_cell,note", "1,k,m,n")
    export(tmp_path, "void", "undated")
    with pytest.raises(SourceError) as exc_info:
        load_tracker_files(spark, str(tmp_path))
    for n, message in enumerate(errors_by_record.values()):
        assert f"sheet=s{n}/sheet_date=undated/export.csv: record 3 {message}" in str(
            exc_info.value
        )
    exc_info.match(
        "sheet=narrow[^;]*no header that names 'side_cell';.*sheet=void[^;]*no header"
    )


def test_loads_mixed_line_endings_and_wide_records(spark, tmp_path):
    records = [HEADER + ",extra", '1,k,m,s,"a\r\nb\r",x', "2,k,m,s,n,", '3,k,m,s,"\n",']
    for sheet, line_ends in {"lf": ["\n"], "mixed": ["\r\n", "\n", "\r\n", ""]}.items():
        export(tmp_path, sheet, "undated", *records, line_ends=line_ends)
    export(tmp_path, "wide", "undated", *("x," * 400 + record for record in records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows_of(
            load_tracker_files(spark, str(tmp_path)), "sheet", "row_id", "note"
        )
    assert actual == [
        (sheet, *row)
        for sheet in ("lf", "mixed", "wide")
        for row in enumerate(["a\r\nb\r", "n", "\n"], 1)
    ]


def test_custom_header_load_preserves_row_order_and_prunes_date_partitions(
    spark, tmp_path, monkeypatch, caplog
):
    trackers_dir = tmp_path / "trackers"
    header = "Comment,Owner,Why no ready date,Detail, Line reference "
    export(
        trackers_dir,
        "paid_orders",
        "undated",
        "Static PO List,Status",
        "PO1,Paid",
        ",",
        "",
        "PO1,Open",
        "PO1 ,NA",
    )
    export(trackers_dir, "prd", FRIDAY, "Ready dates,,,,", header, '"a\rb",me,late,,L1')
    export(trackers_dir, "prd", "2025-06-12", 'junk"')
    opened_paths = []
    read_text = type(spark.read).text
    monkeypatch.setattr(
        type(spark.read),
        "text",
        lambda self, paths, **kw: opened_paths.extend(paths)
        or read_text(self, paths, **kw),
    )

    loaded_df = own_header_sheet_load(
        spark, str(tmp_path), str(tmp_path / "out"), layout_file=EXAMPLE_LAYOUT
    )
    assert rows_of(loaded_df) == [
        ("paid_orders", None, 1, "PO1", "Paid", None, None, True, False),
        ("paid_orders", None, 3, "PO1", "Open", None, None, False, True),
        ("paid_orders", None, 4, "PO1 ", "NA", None, None, True, True),
        ("prd", date(2025, 6, 13), 1, "L1", "late", None, "a\rb", True, True),
    ]
    assert [path.split("/")[-2] for path in opened_paths] == [
        "sheet_date=undated",
        f"sheet_date={FRIDAY}",
    ]
    stored_df = read_table(
        spark,
        Versions(spark, f"{tmp_path}/out/sheets/{RUN_DATE}").current(),
        "tracker_rows",
    )
    assert rows_of(stored_df, "row_id", "main_cell") == list(
        enumerate(["Paid", None, "Open", "NA", "late"], 1)
    )
    assert "will miss the sheet qc" in caplog.text


def test_loads_mixed_csv_dialects_across_splits(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*SEPARATORS, *'"\n €ßŸ’', "\r\n", "1,5"]
    expected = []
    dialects = {
        "qc": (";", "windows-1252"),
        "fob": ("\t", "utf-8"),
        "g2": ("|", "windows-1252"),
        "g4": (",", "utf-8"),
    }
    for sheet, (separator, encoding) in dialects.items():
        rows = [
            [n, *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4))]
            for n in range(200)
        ]
        path = tmp_path / f"sheet={sheet}/sheet_date=undated/export.csv"
        path.parent.mkdir(parents=True)
        with path.open("w", newline="", encoding=encoding) as file:
            csv.writer(file, delimiter=separator).writerows(
                [["Prüfung"], HEADER.split(","), *rows]
            )
        expected += [
            (sheet, n, *(cell or None for cell in cells)) for n, *cells in rows
        ]
    (tmp_path / "layout.toml").write_text("""
        separator = ";"
        encoding = "windows-1252"
        trackers.fob = { separator = "\\t", encoding = "utf-8" }
        trackers.g2 = { separator = "|" }
        trackers.g4 = { separator = ",", encoding = "utf-8" }
    """)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        loaded_df = load_tracker_files(
            spark, str(tmp_path), layout_file=tmp_path / "layout.toml"
        )
    assert rows_of(loaded_df, "sheet", *HEADER.split(",")) == sorted(expected)
    with pytest.raises(
        SourceError,
        match="sheet fob: .*no header.*sheet g2: .*no header.*sheet qc: .*no header",
    ):
        load_tracker_files(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('[trackers.qc]\nkey = "Line"', "trackers.qc may have headers for"),
        ('[trackers.qc]\nnote = "Comment"', "no header for key_cell"),
        ("[tracker.qc]", "beside 'trackers'"),
        ('[trackers.qc]\nseparator = ";;"', "for trackers.qc the separator must be"),
        ('encoding = "utf-16"', "the encoding one of"),
        ("[", "cannot be read"),
    ],
)
def test_rejects_invalid_layout_file(tmp_path, text, fault):
    (tmp_path / "layout.toml").write_text(text)
    with pytest.raises(SourceError, match=f"layout.toml.*{fault}"):
        load_tracker_layouts(tmp_path / "layout.toml")


def test_loads_mapping_sheets_and_rules_from_files(spark, tmp_path):
    def load():
        return load_mapping_files(
            spark,
            f"{tmp_path}/mappings",
            f"{tmp_path}/overrides.json",
            tmp_path / "layout.toml",
        )

    (tmp_path / "layout.toml").write_text("[mappings.teams]\nrequired = false")
    write_empty_sheets(tmp_path, without=["teams"])
    export(
        tmp_path / "mappings",
        "buffers",
        None,
        "row_id,key_cell,main_cell,buffer_days,keep_future",
        "1,01,,-2,",
    )
    (tmp_path / "overrides.json").write_text(
        json.dumps({"rules": [RULE]}, indent=1), encoding="utf-8-sig"
    )
    assert rows_of(load(), "sheet", "key_cell", "buffer_days", "conditions") == [
        ("buffers", "01", -2, None),
        ("overrides", "08", None, [("plt", ">", "30")]),
    ]
    (tmp_path / "layout.toml").write_text("")
    export(
        tmp_path / "mappings",
        "buffers",
        None,
        "row_id,key_cell,main_cell,buffer_days,other",
    )
    with pytest.raises(
        SourceError,
        match="sheet=buffers.*no header that names 'keep_future'; sheet teams:.*has no file",
    ):
        load()


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("", "is not a list of rules"),
        (json.dumps([RULE])[:30], "is not a list of rules"),
        (json.dumps(RULE), "is not a list of rules"),
        (json.dumps([RULE]) + json.dumps(RULE), "is not a list of rules"),
        (json.dumps([RULE, 3]), "rule 2 is no JSON object"),
        (
            json.dumps([RULE]).replace("conditions", "condition"),
            "rule 1 has the unknown key condition",
        ),
        (
            '[{"row_id": 1, "conditions": []}]',
            "rule 1 lacks the key key_cell, main_cell",
        ),
        (
            json.dumps([RULE]).replace("]}", '], "conditions": []}'),
            "rule 1 has a key twice",
        ),
        (
            json.dumps([RULE]).replace('"val"', '"value"'),
            "rule 1 has a condition that has the unknown key value",
        ),
        (
            json.dumps([{**RULE, "conditions": RULE["conditions"][0]}]),
            "rule 1 has conditions that are no list",
        ),
        (json.dumps([{**RULE, "row_id": None}]), "rule 1 has no readable row_id"),
    ],
)
def test_invalid_rule_file_error_includes_file_name(spark, tmp_path, text, fault):
    (tmp_path / "rules.json").write_text(text)
    with pytest.raises(SourceError, match=f"rules.json:? {fault}"):
        read_rule_file(
            spark,
            f"{tmp_path}/rules.json",
            {"row_id": "bigint", "key_cell": "string", "main_cell": "string"},
        )


def test_reads_rule_directory_as_json_lines(spark, tmp_path):
    for name, texts in {"b.json": "CD", "a.json": "AB"}.items():
        (tmp_path / name).write_text(
            "".join(f'{{"text": "{text}", "conditions": null}}\n\n' for text in texts)
        )
    rules_df = read_rule_file(spark, str(tmp_path), {"text": "string"})
    assert [rule.text for rule in rules_df.orderBy("place").collect()] == list("ABCD")


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """A database with two confirmed, compliant orders whose required deposits have no ledger entry."""
    terms = {
        "supplier_payment_terms": "30% PI 0d 70% CI 0d 0% BL 0d",
        "supplier_confirmation_status": "Confirmed",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("catalog"),
        po_snapshots=[
            snapshot_row(order, po_vendor="7 Maker", marketplace_header="US", **terms)
            for order in ("PO1", "PO2")
        ],
        product_master=[
            {
                "item": "ITEM",
                "compliance": [
                    {
                        "marketplace": "US",
                        "vendor": "7",
                        "compliance_status": "Approved",
                    }
                ],
            }
        ],
        stage_dates=[milestone_row("PO1", po_created_date=at("2025-06-01"))],
        stage_config=[stage("08", "po_created_date", lead_days=4)],
    )
    spark.sql("CREATE DATABASE exported")
    for name in SCHEMAS.keys() - {"tracker_rows", "mapping_rows"}:
        spark.catalog.createTable(
            f"exported.{name}", f"{data_dir}/{name}.parquet", "parquet"
        )
    return "exported"


def test_daily_run_from_exports_matches_hand_calculated_report(
    spark, catalog, tmp_path
):
    write_empty_sheets(tmp_path, EXAMPLE_LAYOUT)
    trackers_dir = tmp_path / "trackers"
    mappings_dir = tmp_path / "mappings"
    # The first row per key is used, so PO1's deposit is paid and it awaits its ready date. PO2 awaits its invoice.
    export(
        trackers_dir,
        "paid_orders",
        "undated",
        "Static PO List,Status",
        "PO1,Paid In Full",
        "PO1,Open",
    )
    export(
        trackers_dir,
        "packaging",
        "undated",
        "Order and item,Artwork status,Detail,Comment",
        "PO1ITEM,Labels Not Required,,",
    )
    for day, reason in {FRIDAY: '"Mould, broken"', "2025-06-16": "Too new"}.items():
        export(
            trackers_dir,
            "prd",
            day,
            "Title",
            "Why no ready date,Line reference,Detail,Comment",
            f"{reason},PO1ITEM1,,",
        )
    export(
        mappings_dir,
        "blockers",
        None,
        "row_id,key_cell,main_cell",
        '1,"Mould, broken",SM',
    )
    export(
        mappings_dir,
        "vendors",
        None,
        "row_id,key_cell,main_cell,cm,sm",
        "2,7,Home,buyer_1,sourcing_2",
    )
    (tmp_path / "overrides.json").write_text(
        json.dumps([{**RULE, "key_cell": "03", "main_cell": "New", "conditions": []}])
    )

    exported_df = daily_run_from_exports(
        spark, catalog, str(tmp_path), layout_file=EXAMPLE_LAYOUT
    )
    assert collect_by_key(
        exported_df,
        "document_number",
        "status_code",
        "blocker",
        "contact",
        "vendor_team",
        "days",
    ) == {
        "PO1": ("08", "Mould, broken", "sourcing_2", "Home", "10"),
        "PO2": ("03", "Not in PI Sheet", "Unassigned", "Home", "New"),
    }


def test_check_reports_all_invalid_sheets_and_daily_run_writes_nothing(
    spark, catalog, tmp_path
):
    write_empty_sheets(tmp_path, without=["teams", "g2"])
    trackers_dir = tmp_path / "trackers"
    export(trackers_dir, "g2", "2025-06-12", HEADER, "1,k,m,s,n")
    export(trackers_dir, "prd", FRIDAY, HEADER, "1,k,,,", "2,,m,,", "3,k,,,", "4,K,,,")
    export(trackers_dir, "qc", "undated", HEADER, "5,k")
    export(trackers_dir, "fob", "undated", HEADER, "6,k", name="more.csv")
    export(trackers_dir, "fob", "undated", "row_id,key")
    (tmp_path / "overrides.json").write_text("")

    results = collect_by_key(
        sheet_folder_check(spark, str(tmp_path)),
        "sheet",
        "verdict",
        "records",
        "distinct_keys",
    )
    errors = {
        "fob": "missing_column",
        "g2": "absent",
        "qc": "malformed",
        "overrides": "malformed",
        "teams": "absent",
    }
    expected = {
        "prd": ("ok", 4, 2),
        **{sheet: (error, None, None) for sheet, error in errors.items()},
    }
    assert (
        len(results) == 29
        and results == dict.fromkeys(results, ("empty", 0, 0)) | expected
    )
    with pytest.raises(
        SourceError, match=".*".join(f"sheet {sheet}:" for sheet in errors)
    ):
        daily_run_from_exports(spark, catalog, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
