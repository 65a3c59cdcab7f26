"""Edge-case tests for warehouse extracts and tracker sheets, using hand-written rows."""

from __future__ import annotations

from datetime import date

import pytest

from leadline.trackers.blockers import compute_blocker_ages, get_first_blockers
from leadline.trackers.gates import SUPPLIER_RELEASED, get_gate_verdicts
from leadline.trackers.sheets import filter_current_rows, get_sheet_date
from leadline.warehouse import bills, milestones, orders, portal, shipments
from tests.builders import (
    RUN_DATE,
    at,
    collect_by_key,
    event_row,
    milestone_row,
    rows_of,
    sheet_row,
    snapshot_row,
    table,
)


def test_open_lines_uses_latest_snapshot(spark):
    snapshots_df = table(
        spark,
        "po_snapshots",
        snapshot_row("CLOSED", taken="2025-06-02", final_status="Closed"),
        snapshot_row("CLOSED"),
        snapshot_row("REOPENED", final_status="Fully Billed"),
        snapshot_row("REOPENED", taken="2025-06-02", quantity_fulfilled=4),
        snapshot_row("TIED", quantity=1),
        snapshot_row("TIED", quantity=2),
        snapshot_row("TIED", quantity=3, final_status="Closed"),
        snapshot_row("TRANSFER", scm_po_scm_memo="import_ic_flow"),
        snapshot_row("NOSTATUS", final_status=None),
        snapshot_row("NOCOUNT", quantity_fulfilled=None),
        snapshot_row("  "),
        snapshot_row(None),
    )
    assert collect_by_key(
        orders.open_lines(snapshots_df), "document_number", "pending_units"
    ) == {"REOPENED": 6, "TIED": 2}


def test_batch_signoff_uses_latest_version_with_known_status(spark):
    def upload_event(
        event_time, created_date, status, packing_list_id="BATCH0000001#1"
    ):
        return event_row(
            "packing_list",
            event_time,
            shipment_batch_id_pl_id=packing_list_id,
            created_date=created_date,
            status=status,
        )

    portal_log_df = table(
        spark,
        "portal_log",
        upload_event("2025-06-01", "2025-05-02 00:00:00", "accepted-sm"),
        upload_event("2025-06-02", "2025-05-01 00:00:00", "accepted-ffw"),
        upload_event("2025-06-03", "soon", "rejected-ffw"),
        upload_event("2025-06-04", "2025-05-03 00:00:00", "Accepted-FFW"),
        upload_event(
            "2025-06-04", "2025-05-03 00:00:00", "uploaded", packing_list_id="SHORT#1"
        ),
    )
    assert collect_by_key(
        portal.batch_signoffs(portal_log_df), "batch_id", "signoff"
    ) == {"BATCH0000001": "14c. FFW Sign-Off Missing"}


def test_excludes_bill_when_latest_row_has_no_order(spark):
    def bill_row(bill_number, snapshot_date, status, order="Order PO000001"):
        return dict(
            feed="prepayment",
            bill_number=bill_number,
            snapshot_date=at(snapshot_date),
            status=status,
            s_c_po=order,
        )

    bills_df = table(
        spark,
        "vendor_bills",
        bill_row("tied", "2025-06-01", "Rejected"),
        bill_row("tied", "2025-06-02", " PAID in full "),
        bill_row("tied", "2025-06-02", None),
        bill_row("detached", "2025-06-01", "Open"),
        bill_row("detached", "2025-06-02", "Open", order=None),
        bill_row("x-cancelled", "2025-06-02", "Open"),
    )
    statuses_df = bills.get_latest_deposit_statuses(
        bills_df, table(spark, "po_snapshots", snapshot_row())
    )
    expected = [("tied", None, 4), ("tied", " PAID in full ", 1)]
    assert rows_of(statuses_df, "bill_number", "status", "status_rank") == expected


def test_bills_are_listed_in_row_id_order_across_chunks(spark):
    def invoice_line(row_id, bill_number):
        return dict(
            feed="invoice_line",
            po_line_unique_key=1,
            row_id=row_id,
            bill_number=bill_number,
            quantity=-1,
        )

    large_row_id = 10 * bills.ROW_IDS_PER_CHUNK
    rows = [
        invoice_line(large_row_id, "c"),
        invoice_line(2, ""),
        invoice_line(1, "b"),
        invoice_line(1, "b"),
        invoice_line(-large_row_id, "a"),
        invoice_line(large_row_id // 2, None),
    ]
    assert rows_of(
        bills.aggregate_bills_per_line(table(spark, "vendor_bills", *rows))
    ) == [(1, 5, "a, b, , c", None, None, -5)]


def test_shipment_with_unbatched_line_is_not_released_by_supplier(spark):
    upload = {
        "shipment_batch_id_pl_id": "B1#2",
        "telex_status": "uploaded",
        "created_date": "2025-05-01 10:00:00",
    }
    snapshots = [
        snapshot_row(po_line_unique_key=1, batch_id="B1"),
        snapshot_row(po_line_unique_key=2, batch_id=""),
    ]
    release_dates_df = shipments.release_dates(
        table(
            spark,
            "shipment_lines",
            *(
                {"shipment_number": "S1", "po_line_unique_key": key}
                for key in (1, 2, None)
            ),
        ),
        table(
            spark,
            "shipment_headers",
            {"shipment_number": "S1", "telex_release_date": "tbd"},
        ),
        orders.line_keys(table(spark, "po_snapshots", *snapshots)),
        table(spark, "portal_log", event_row("packing_list", "2025-05-01", **upload)),
    )
    assert rows_of(shipments.with_release_states(release_dates_df)) == [
        ("S1", None, None, None, "Not Released", "Not Released", "Not Released"),
        (
            "S1",
            "B1",
            date(2025, 5, 1),
            None,
            "Released",
            "Not Released",
            "Not Released",
        ),
    ]


def test_production_lead_time_uses_first_open_milestone_row(spark):
    created = {"po_created_date": at("2025-01-01 23:00")}
    stage_dates_df = table(
        spark,
        "stage_dates",
        milestone_row(line=1, final_status="Closed"),
        milestone_row(
            line=1,
            planned_prd=at("2025-03-02 01:00"),
            supplier_payment_terms="0% PI 0d 100% CI",
            **created,
        ),
        milestone_row(line=1),
        milestone_row(
            line=2,
            planned_prd=at("2024-12-01"),
            supplier_payment_terms="5% PI",
            **created,
        ),
        milestone_row(line=3, **created),
        milestone_row(line=4, item="OTHER"),
    )
    lines_df = orders.open_lines(
        table(
            spark, "po_snapshots", *(snapshot_row(line=line) for line in (1, 2, 3, 4))
        )
    )
    inputs_df = milestones.build_stage_inputs(stage_dates_df, lines_df)
    expected = {1: (45, 0, 1), 2: (24, 1, 0), 3: (50, 0, 0)}
    assert (
        collect_by_key(inputs_df, "line_id", "plt", "pi_applicable", "ci_applicable")
        == expected
    )


@pytest.mark.parametrize(
    ("run_day", "expected_day"), [(12, 12), (13, 13), (14, 13), (15, 13), (16, 16)]
)
def test_sheet_date_falls_back_to_friday_on_weekends(run_day, expected_day):
    assert get_sheet_date(date(2025, 6, run_day)) == date(2025, 6, expected_day)


def test_empty_value_placeholders_are_sheet_specific(spark):
    tracker_df = table(
        spark,
        "tracker_rows",
        sheet_row("prd", "zero kept", "0"),
        sheet_row("spd", "zero", "0"),
        sheet_row("spd", "space kept", " "),
        sheet_row("g4", "space", " "),
        sheet_row("g4", "padded", " late "),
        sheet_row("compliance", "resolved", "Manual", "Yes"),
        sheet_row("telex_supplier", "S1", "", "by batch"),
        sheet_row("prd", "other day", "late", sheet_date=date(2025, 6, 16)),
    )
    assert collect_by_key(
        get_first_blockers(filter_current_rows(tracker_df, RUN_DATE)),
        "lookup_key",
        "blocker",
    ) == {
        "zero kept": "0",
        "zero": "No SPD Blocker Mentioned",
        "space kept": " ",
        "space": "No G4 Blocker Mentioned",
        "padded": "late",
        "resolved": "Compliance Blocker Resolved",
        "by batch": "No Telex Blocker Mentioned",
    }


def test_gate_verdict_ignores_other_rows_when_selected_row_is_empty(spark):
    tracker_df = table(
        spark,
        "tracker_rows",
        *(sheet_row("payrun", "K", verdict) for verdict in ("", "Pay")),
        *(sheet_row("booking_form", "K", verdict) for verdict in ("Sent", None)),
        *(
            sheet_row("telex_supplier", "K", action)
            for action in (SUPPLIER_RELEASED, None)
        ),
        *(
            sheet_row("fob", "K", deadline, "expected")
            for deadline in (None, "deadline")
        ),
    )
    verdicts = collect_by_key(
        get_gate_verdicts(filter_current_rows(tracker_df, RUN_DATE)), "sheet", "verdict"
    )
    assert verdicts == {
        "payrun": None,
        "booking_form": None,
        "telex_supplier": "Not Released",
        "fob": "expected",
    }


def test_blocker_streak_spans_days_without_sheet_and_resets_when_key_is_absent(spark):
    blocker_history = {
        "steady": {6: "old", 10: " late", 12: "late", 13: "late "},
        "gap": {6: None, 12: "", 13: None},
        "gone": {10: "late", 12: "late", 16: "late"},
    }
    rows = [
        sheet_row("prd", key, blocker, sheet_date=date(2025, 6, day))
        for key, blockers_by_day in blocker_history.items()
        for day, blocker in blockers_by_day.items()
    ]
    assert rows_of(
        compute_blocker_ages(table(spark, "tracker_rows", *rows), RUN_DATE)
    ) == [
        ("prd", "gap", None, date(2025, 6, 12), 2, 2),
        ("prd", "steady", "late", date(2025, 6, 6), 4, 3),
    ]
