"""Deposit and invoice status for each line, with payment rollups by batch and shipment."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadline.functions.terms import credit_days_sql, share_sql
from leadline.operators.lookups import Lookup
from leadline.operators.picking import first_per_key
from leadline.report.logistics import SHIPMENT
from leadline.report.topics import ORDER_JOIN_KEY, ReportInputs, ColumnGroup
from leadline.trackers.gates import get_sheet_verdicts
from leadline.trackers.mappings import get_first_per_key
from leadline.warehouse.portal import INVOICE_NOT_UPLOADED, get_latest_invoice_events


def _build_deposit_lookups(inputs: ReportInputs) -> list[Lookup]:
    extracts = inputs.extracts
    paid_orders = get_first_per_key(
        inputs.sheets,
        "paid_orders",
        listed_status="coalesce(main_cell, 'Not Submitted')",
    )
    bills = first_per_key(
        extracts.prepayment_bill_status,
        ["po_number"],
        "status_rank",
        F.asc_nulls_last("status"),
    )
    invoice_events = get_latest_invoice_events(
        inputs.tables["portal_log"], per=["po_number"]
    )
    pay_run = get_first_per_key(
        inputs.sheets, "payrun", "side_cell", payrun_status="trim(main_cell)"
    )
    return [
        Lookup(ORDER_JOIN_KEY, paid_orders),
        Lookup(ORDER_JOIN_KEY, bills.selectExpr("po_number", "status AS bill_status")),
        Lookup(
            ORDER_JOIN_KEY,
            invoice_events.select("po_number", "portal_status"),
            {"portal_status": INVOICE_NOT_UPLOADED},
        ),
        Lookup(ORDER_JOIN_KEY, pay_run, {"payrun_status": "Not In Payment Sheet"}),
    ]


def _build_pay_run_lookups(inputs: ReportInputs) -> list[Lookup]:
    statuses = get_sheet_verdicts(inputs.sheets, "payrun", "payrun_verdict")
    return [
        Lookup(
            ["invoice_number"],
            statuses.selectExpr("concat('Bill #', key_cell)", "payrun_verdict"),
        )
    ]


def _build_group_aggregates(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_has_bl": "bool_or(line_type = 'BL')",
        f"{prefix}_has_unsubmitted": "bool_or(line_submission = 'Not Submitted')",
        f"{prefix}_has_unpaid": "bool_or(line_payment = 'Not Paid')",
        f"{prefix}_worst_approval": """CASE
            WHEN bool_or(line_approval = 'Reject') THEN 'Reject'
            WHEN bool_or(line_approval = 'Not In Payment Sheet') THEN 'Not In Payment Sheet'
            WHEN bool_and(line_approval = 'Pay') THEN 'Pay' ELSE 'On Hold' END""",
    }


def _build_group_rules(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_type": f"IF({prefix}_has_bl, 'BL', line_type)",
        f"{prefix}_submission": f"IF({prefix}_has_unsubmitted, 'Not Submitted', line_submission)",
        f"{prefix}_payment": f"IF({prefix}_has_unpaid, 'Not Paid', line_payment)",
        f"{prefix}_approval": f"coalesce({prefix}_worst_approval, line_approval)",
    }


DEPOSIT = ColumnGroup(
    lookups=_build_deposit_lookups,
    line_rules={
        "ledger_status": "coalesce(listed_status, bill_status, 'Not Submitted')"
    },
)

LINE_PAYMENT = ColumnGroup(
    reads=["supplier_payment_terms", "invoice_number", "invoice_status"],
    lookups=_build_pay_run_lookups,
    line_rules={
        "pi_pct": share_sql("supplier_payment_terms", "PI"),
        "ci_pct": share_sql("supplier_payment_terms", "CI"),
        "bl_pct": share_sql("supplier_payment_terms", "BL"),
        "bl_days": credit_days_sql("supplier_payment_terms"),
        "line_type": "CASE WHEN pi_pct = 100 THEN 'PI' WHEN pi_pct + ci_pct = 100 THEN 'CI' ELSE 'BL' END",
        "line_submission": "IF(invoice_number <> '' OR bl_days > 0, 'Submitted', 'Not Submitted')",
        "line_payment": "IF(invoice_status = 'Bill:Paid In Full' OR bl_days > 0, 'Paid', 'Not Paid')",
        "line_approval": "coalesce(payrun_verdict, IF(line_payment = 'Paid', 'Pay', 'Not In Payment Sheet'))",
    },
)

# Lines ship together, so one unpaid line blocks its entire batch and inbound shipment ("inb").
BATCH_PAYMENT = ColumnGroup(
    needs=[LINE_PAYMENT],
    reads=["batch_id"],
    batch_totals=_build_group_aggregates("batch"),
    rules=_build_group_rules("batch"),
)
SHIPMENT_PAYMENT = ColumnGroup(
    needs=[LINE_PAYMENT, SHIPMENT],
    shipment_totals=_build_group_aggregates("inb"),
    rules=_build_group_rules("inb"),
)
