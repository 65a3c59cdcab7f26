from __future__ import annotations

import json
import random
from datetime import date, timedelta

import pytest

from leadline.catalog import JOBS
from leadline.definitions import get_definition_sql
from leadline.history.backlog import compute_daily_changes, compute_weekly_backlog
from leadline.history.queries import snapshot_distinct_counts
from leadline.operators.sequences import SMALL_GROUP_ROWS
from leadline.quality.order_groups import find_order_groups
from leadline.quality.queries import source_link_audit
from leadline.sources.versions import read_current_version
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    physical_plan,
    rows_of,
    snapshot_row,
    table,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def hot_line_dir(spark, tmp_path_factory):
    """Write a skewed dataset in which about half of the snapshots belong to one order line."""
    rng = random.Random(4)
    rows = [
        snapshot_row(
            line=rng.choice([0, rng.randrange(5000)]),
            snapshot_datetime=at("2025-01-01")
            + timedelta(minutes=rng.randrange(200_000)),
            production_status=rng.choice([None, "Started", "Started", "Done"]),
            prd=rng.choice(
                [None, at("2025-07-01") + timedelta(hours=rng.randrange(72))]
            ),
        )
        for _ in range(3 * SMALL_GROUP_ROWS)
    ]
    return write_tables(tmp_path_factory.mktemp("hot-line"), po_snapshots=rows)


@pytest.mark.parametrize("job", ["production_status_history", "ready_date_slippage"])
def test_skewed_line_history_is_sliced_and_matches_sql_definition(
    spark, hot_line_dir, job
):
    result_df = JOBS[job](spark, hot_line_dir)
    assert "_slice" in physical_plan(result_df)
    assert_same_rows(result_df, run_sql(get_definition_sql(job), hot_line_dir))


def test_weekly_backlog_uses_latest_snapshot_before_each_monday(spark):
    snapshots_df = table(
        spark,
        "po_snapshots",
        snapshot_row(taken="2020-01-01", marketplace_header="US"),
        snapshot_row(taken="2025-05-19 00:00", final_status="Closed"),
        snapshot_row(taken="2025-06-01 23:59", quantity=4, item_rate_eur=0.5),
        snapshot_row(taken="2025-06-09 00:00", quantity=99),
    )
    assert rows_of(
        compute_weekly_backlog(snapshots_df, RUN_DATE, first_week=date(2025, 5, 12))
    ) == [
        (date(2025, 5, 12), "US", 1, 10, 0.0),
        (date(2025, 5, 19), "US", 1, 10, 0.0),
        (date(2025, 6, 2), None, 1, 4, 2.0),
        (date(2025, 6, 9), None, 1, 4, 2.0),
    ]


def test_daily_changes_distinguish_null_from_empty_and_ignore_untracked_columns(spark):
    yesterday = {"taken": "2025-06-14 00:00"}
    snapshots_df = table(
        spark,
        "po_snapshots",
        *(snapshot_row(order) for order in ("changed", "closed", "same")),
        snapshot_row("changed", batch_id="", quantity_fulfilled=3, **yesterday),
        snapshot_row("closed", quantity_fulfilled=10, **yesterday),
        snapshot_row("opened", **yesterday),
        snapshot_row("same", po_vendor="other", **yesterday),
        snapshot_row("too new", taken="2025-06-15 00:00"),
    )
    assert rows_of(compute_daily_changes(snapshots_df, RUN_DATE)) == [
        ("changed", 1, "changed", ["batch_id", "quantity_fulfilled"], 10, 7),
        ("closed", 1, "closed", [], 10, None),
        ("opened", 1, "opened", [], None, 10),
    ]


def test_approximate_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = [
        tuple(row.values())
        for row in run_sql(
            get_definition_sql("exact_distinct_counts"), data_dir
        ).to_pylist()
    ]
    approx_counts = {
        row[:3]: row[3:] for row in snapshot_distinct_counts(spark, data_dir).collect()
    }
    assert approx_counts == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    }


def test_orders_are_grouped_by_batch_and_shipment_without_id_collisions(spark):
    order_batches = [
        ("C", "X"),
        ("B", "X"),
        ("D", ""),
        ("E", ""),
        ("", "X"),
        (None, "X"),
    ]
    order_shipments = [("A", "S"), ("C", "S"), ("F", "X"), ("G", None)]
    groups_df = find_order_groups(
        table(
            spark,
            "batch_lines",
            *(
                {"po_number": order, "batch_id": batch}
                for order, batch in order_batches
            ),
        ),
        table(
            spark,
            "shipment_lines",
            *(
                {"po": order, "shipment_number": shipment}
                for order, shipment in order_shipments
            ),
        ),
    )
    expected = {
        **dict.fromkeys("ABC", ("A", 3)),
        **{order: (order, 1) for order in "DEFG"},
    }
    assert collect_by_key(groups_df, "po_number", "group_id", "group_size") == expected


def test_audit_reports_every_link_and_quarantines_full_orphan_rows(spark, tmp_path):
    orphan = {"row_id": 9, "po_number": "po000001", "incoterms": "FOB"}
    batch_lines = [
        {"po_number": "PO000001"},
        {"po_number": "  "},
        {"po_number": None},
        orphan,
        orphan,
    ]
    data_dir = write_tables(
        tmp_path / "in",
        po_snapshots=[snapshot_row(), snapshot_row("  ")],
        batch_lines=batch_lines,
    )
    counts_by_link = {
        row[0]: row[1:]
        for row in source_link_audit(spark, data_dir, str(tmp_path)).collect()
    }
    assert len(counts_by_link) == 6
    assert counts_by_link["batch_lines.po_number"] == (5, 1, 2, 1, 1)
    assert counts_by_link["shipment_notes.shipment_number"] == (0, 0, 0, 0, 0)
    (quarantined,) = read_current_version(
        spark, f"{tmp_path}/link_quarantine"
    ).collect()
    assert (quarantined.link_name, json.loads(quarantined.row)) == (
        "batch_lines.po_number",
        orphan,
    )
