"""Tests on small order datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from leadline.catalog import JOBS
from leadline.lateness.management import worklists
from tests.builders import at, milestone_row, rows_of, snapshot_row, stage, write_tables

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def diamond_dir(spark, tmp_path_factory):
    """Write input tables for a diamond-shaped stage DAG.

    Stages 02 (10 days) and 03 (4 days) depend on 01, and 04 depends on both. The run date is June 15.

    line  01 target/actual  02 target/actual  03 target  04 target
    1     May 3 / May 9     May 19 / -        May 13     May 20
    2     Jun 3 / Jun 1     Jun 11 / Jun 14   Jun 5      Jun 15
    3     Jun 16 / -        Jun 26 / -        Jun 20     Jun 27
    """
    dates_by_line = {
        1: ("05-01", "05-09"),
        2: ("06-01", "06-01", "06-14"),
        3: ("06-14",),
    }
    date_columns = ("po_created_date", "po_approval_date", "pi_payment_date")
    return write_tables(
        tmp_path_factory.mktemp("diamond"),
        po_snapshots=[
            snapshot_row(line=line, incoterms="FOB" if line == 1 else "EXW")
            for line in dates_by_line
        ],
        stage_dates=[
            milestone_row(
                line=line,
                **{name: at(f"2025-{day}") for name, day in zip(date_columns, days)},
            )
            for line, days in dates_by_line.items()
        ],
        stage_config=[
            stage(
                "01", "po_created_date", lead_days=2, actual_field="po_approval_date"
            ),
            stage("02", "01", lead_days=10, actual_field="pi_payment_date"),
            stage(
                "03",
                "01",
                lead_days=4,
                actual_field="spd_ts",
                critical_path=False,
                team_owner="Side",
            ),
            stage("04", "02", "03", lead_days=1, actual_field="item_receipt_date"),
        ],
    )


# Job name -> (filter condition, selected columns, expected rows).
EXPECTED_TIMELINE_RESULTS = {
    "delay_root_cause": (
        "stage_id = '04'",
        "line_id root_team chain",
        [
            (1, "Team", ["04", "02"]),
            (2, "Team", ["04"]),
            (3, "Team", ["04", "02", "01"]),
        ],
    ),
    "stage_slack": (
        "line_id < 3",
        "line_id stage_id slack_days is_tight",
        [
            (1, "02", 0, True),
            (1, "03", 6, False),
            (1, "04", 0, True),
            (2, "03", 9, False),
            (2, "04", 0, True),
        ],
    ),
    "critical_path_delays": (
        "true",
        "line_id delayed_stages overdue_stages total_days worst_stage worst_days",
        [(1, 1, 1, 33, "02", 27), (2, 1, 0, 3, "02", 3)],
    ),
    "team_bottlenecks": (
        "true",
        "stage_id measured delayed late_days mean_delay waiting overdue team_rank team_share",
        [
            ("01", 2, 1, 6, 2.0, 1, 0, 1, 6 / 9),
            ("02", 1, 1, 3, 3.0, 1, 1, 2, 3 / 9),
            ("03", 0, 0, 0, None, 2, 2, 1, None),
            ("04", 0, 0, 0, None, 0, 0, 3, 0.0),
        ],
    ),
    "monthly_delay_trend": (
        "true",
        "stage_id month_start delayed mean_delay rolling_mean previous_mean",
        [
            ("01", MAY, 1, 6.0, 6.0, None),
            ("01", JUNE, 0, -2.0, 2.0, 6.0),
            ("02", JUNE, 1, 3.0, 3.0, None),
        ],
    ),
    "stage_delay_classes": (
        "line_id < 3 AND stage_id <> '03'",
        "line_id stage_id delay_class shown_days",
        [
            (1, "01", "delayed", 6),
            (1, "02", "pending_overdue", 27),
            (1, "04", "pending_overdue", None),
            (2, "01", "early", -2),
            (2, "02", "delayed", 3),
            (2, "04", "pending", None),
        ],
    ),
    "stage_delay_percentiles": (
        "stage_id = '01'",
        "inco measured p50 p90",
        [(None, 2, -2, 6), ("EXW", 1, -2, -2), ("FOB", 1, 6, 6)],
    ),
    "stage_timeline_completed_delays": (
        "stage_id = '02'",
        "line_id delay_days source",
        [
            (1, None, "precedence_based_target"),
            (2, 3, "actual_from_field"),
            (3, None, "precedence_based_target"),
        ],
    ),
    "timeline_export": (
        "true",
        "line_id s_01 s_04 s_05",
        [
            (1, date(2025, 5, 9), date(2025, 5, 20), None),
            (2, JUNE, date(2025, 6, 15), None),
            (3, None, None, None),
        ],
    ),
    "timeline_run_summary": (
        "true",
        "line_count stages_with_delay total_delay_days projected actual adjusted",
        [(3, 3, 7, 9, 3, 0)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_TIMELINE_RESULTS)
def test_timeline_jobs_return_expected_rows(spark, diamond_dir, job):
    condition, columns, expected = EXPECTED_TIMELINE_RESULTS[job]
    assert (
        rows_of(JOBS[job](spark, diamond_dir).where(condition), *columns.split())
        == expected
    )


def test_worklist_keeps_top_20_overdue_lines_without_override(spark):
    rows = [("Ann", n, n, 1.0, "") for n in range(1, 23)]
    rows += [
        ("Bo", 30, 5, None, ""),
        ("Bo", 31, 5, 2.0, ""),
        ("Bo", 32, 9, 2.0, "On hold"),
        ("Bo", 33, 0, 2.0, ""),
    ]
    schema = "contact string, line_id bigint, overdue_days int, pending_value double, override_text string"
    lines_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'P' AS document_number", "'08' AS status_code", "'' AS blocker"
    )
    expected = [
        *(("Ann", rank, 23 - rank, 22) for rank in range(1, 21)),
        ("Bo", 1, 31, 2),
        ("Bo", 2, 30, 2),
    ]
    assert (
        rows_of(worklists(lines_df), "contact", "place", "line_id", "overdue_lines")
        == expected
    )


def test_three_way_match_reconciles_orders_shipments_and_invoices(spark, tmp_path):
    # Each order line is for 10 units at 2.00. Expected verdict -> (units shipped, received, billed, amount billed).
    cases = {
        "matched": (10, 10, 10, 20.9),
        "price_gap": (10, 10, 10, 21.0),
        "over_shipped": (11, 11, 10, 20.0),
        "over_received": (10, 11, 11, 22.0),
        "over_billed": (10, 10, 11, 22.0),
        "incomplete": (10, 4, 10, 20.0),
        "no_order": (1, 1, 1, 2.0),
    }
    keyed_cases = [
        ({"po_line_unique_key": key}, *measures)
        for key, measures in enumerate(cases.values())
    ]
    data_dir = write_tables(
        tmp_path,
        po_snapshots=[
            snapshot_row(item_rate_eur=2.0, **key) for key, *_ in keyed_cases[:-1]
        ],
        shipment_lines=[
            {**key, "quantity_expected": shipped, "quantity_received": received}
            for key, shipped, received, *_ in keyed_cases
        ],
        vendor_bills=[
            {**key, "feed": "invoice_line", "quantity": billed, "amount_eur": amount}
            for key, *_, billed, amount in keyed_cases
        ],
    )
    verdicts_df = JOBS["order_shipment_invoice_match"](spark, data_dir)
    assert rows_of(verdicts_df, "po_line_unique_key", "verdict") == list(
        enumerate(cases)
    )


def test_vendor_scorecard_counts_on_time_in_full_deliveries(spark, tmp_path):
    # Planned for March 1, so due on April 25. Line ID -> (units received, delivery timestamp).
    deliveries = {
        1: (10, "2025-04-25 23:00"),
        2: (10, "2025-04-26"),
        3: (9, "2025-04-01"),
        4: (12, None),
    }
    due_lines = [
        snapshot_row(
            line=line, planned_prd=at("2025-03-01"), quantity_fulfilled=received
        )
        for line, (received, _) in deliveries.items()
    ]
    data_dir = write_tables(
        tmp_path,
        po_snapshots=[*due_lines, snapshot_row(line=5, planned_prd=at("2025-04-21"))],
        stage_dates=[
            milestone_row(
                line=line, actual_delivery_date=delivered_at and at(delivered_at)
            )
            for line, (_, delivered_at) in deliveries.items()
        ],
    )
    assert rows_of(JOBS["vendor_delivery_scorecard"](spark, data_dir)) == [
        (None, date(2025, 4, 1), 4, 2, 3, 1, 0.25)
    ]


def test_shipment_milestones_use_earliest_matching_change(spark, tmp_path):
    changes = [
        ("External Document Number", "", "X1"),
        ("External Document Number", None, "X2"),
        ("Status", "toBeShipped", "received"),
        ("Status", "inTransit", "partiallyReceived"),
        ("Status", "inTransit", "received"),
    ]
    data_dir = write_tables(
        tmp_path,
        shipment_headers=[
            {
                "shipment_number": shipment_number,
                "gross_volume_cbm": gross_volume,
                "net_volume_cbm": 2.0,
            }
            for shipment_number, gross_volume in (("S1", "3.5"), ("S2", "0.0"))
        ],
        shipment_notes=[
            {"shipment_number": "S1", "changed_at": at(f"2025-06-0{day}")}
            | dict(zip(("field_name", "old_value", "new_value"), change))
            for day, change in enumerate(changes, 1)
        ],
    )
    assert rows_of(JOBS["shipment_milestones"](spark, data_dir)) == [
        ("S1", at("2025-06-02"), at("2025-06-04"), 3.5),
        ("S2", None, None, 2.0),
    ]


def test_delivery_estimate_uses_most_advanced_milestone(spark, tmp_path):
    milestone_ts = at("2025-05-01")
    line_overrides = [
        {},
        {"planned_prd": milestone_ts},
        {"planned_prd": milestone_ts, "confirmed_crd": milestone_ts},
        {"batch_id": "B1"},
        {},
    ]
    data_dir = write_tables(
        tmp_path,
        po_snapshots=[
            snapshot_row(line=line, po_line_unique_key=line, **overrides)
            for line, overrides in enumerate(line_overrides)
        ],
        batch_lines=[{"batch_id": "B1", "actual_pickup_date": milestone_ts}],
        shipment_headers=[
            {
                "shipment_number": "S1",
                "actual_shipping_date": milestone_ts,
                "actual_arrival_date": milestone_ts,
            }
        ],
        shipment_lines=[
            {
                "shipment_number": "S1",
                "po": "PO000001",
                "item": "ITEM",
                "po_line_unique_key": 4,
            }
        ],
    )
    assert rows_of(
        JOBS["estimated_delivery_dates"](spark, data_dir),
        "line_id",
        "basis",
        "estimated_delivery",
    ) == [
        (0, "run_date", date(2025, 9, 23)),
        (1, "planned_prd", date(2025, 6, 25)),
        (2, "confirmed_crd", date(2025, 6, 15)),
        (3, "batch_pickup_at", date(2025, 6, 20)),
        (4, "arrived_at", date(2025, 5, 16)),
    ]
