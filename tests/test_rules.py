"""Tests for applying rule tables to the report in order. All rules are synthetic."""

from __future__ import annotations

import json
import operator
import random

import pytest
from leadline.plans.daily_run import daily_run_with_rules
from leadline.sources.tables import SourceError
from leadline.sources.versions import Versions
from tests.builders import rows_of, sheet_row, snapshot_row, stage, table, write_tables

SCHEMA = "id int, status_code string, vendor bigint, price double, item string, contact string"
COMPARISONS = dict(
    zip(
        ["==", "!=", "<", "<=", ">", ">="],
        map(vars(operator).get, "eq ne lt le gt ge".split()),
    )
)


def holds(row, column, op, value):
    if column not in row or op not in COMPARISONS:
        return False
    if value is None:
        return op == ("==" if row[column] is None else "!=")
    if column in ("vendor", "price"):
        try:
            value = (
                int(value) if value.isdigit() and column == "vendor" else float(value)
            )
        except ValueError:
            return False
    return op == "!=" if row[column] is None else COMPARISONS[op](row[column], value)


def reference_apply_rules(row, rules):
    row = {**row, "override_text": "", "chaser": "", "contact": row["contact"] or ""}
    for status, text, conditions, target_col in rules:
        if (
            status
            and text
            and target_col
            and status == row["status_code"]
            and all(holds(row, *c) for c in conditions)
        ):
            row[target_col] = (
                text if row[target_col] in ("", text) else f"{row[target_col]} | {text}"
            )
    return row


def test_daily_run_applies_rule_file_to_export(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        po_snapshots=[snapshot_row(line=n, po_vendor=f"{n} Maker") for n in (1, 2)],
        stage_config=[stage("01")],
        mapping_rows=[sheet_row("overrides", "B", "From the sheet")],
    )
    vendor_filter = [{"col": "vendor_id", "op": "==", "val": 2}]
    rules = [
        {
            "status": "B. Compliance Blocked",
            "conditions": vendor_filter,
            "target_column": "next.step",
            "text": "Call",
        },
        {
            "status": "B",
            "conditions": [{"col": "next.step", "op": "!=", "val": ""}],
            "target_column": "override_text",
            "text": "Chased",
        },
        {
            "status": "B",
            "conditions": vendor_filter,
            "target_column": "pending_units",
            "text": "unsure",
        },
        {"status": "B", "conditions": None, "target_column": "skipped", "text": ""},
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    exported_df = daily_run_with_rules(
        spark, data_dir, tmp_path / "rules.json", str(tmp_path / "out")
    )
    assert "skipped" not in exported_df.columns
    assert rows_of(exported_df, "line_id", "`next.step`", "pending_units", "days") == [
        (1, None, "10", "NA"),
        (2, "Call", "10 | unsure", "Chased"),
    ]

    (tmp_path / "rules.json").write_text(
        json.dumps(rules).replace("target_column", "target")
    )
    with pytest.raises(
        SourceError, match="rules.json: rule 1 has the unknown key target"
    ):
        daily_run_with_rules(
            spark, data_dir, tmp_path / "rules.json", str(tmp_path / "out")
        )
    assert len(Versions(spark, f"{tmp_path}/out/daily/export").finished()) == 1
