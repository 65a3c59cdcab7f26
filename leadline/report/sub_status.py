"""Derive each line's sub-status: the status code plus a letter suffix identifying why it is pending."""

from __future__ import annotations

from leadline.functions.sql import case_when, literal, select_by_index
from leadline.report.attributes import PORTAL_LISTING, READY_DATE
from leadline.report.logistics import BOOKING_FORM
from leadline.report.notes import NOTE_SOURCES, TRACKER_NOTES
from leadline.report.steps import CURRENT_STATUS, STEPS
from leadline.report.topics import ColumnGroup
from leadline.trackers.blockers import BLOCKER_SHEETS

OTHERWISE = "true"
_TO_MARKETPLACE_WAREHOUSE = "wh_type = 'AMZ'"
_NO_REASON_FOR_SPD = f"l2_spd IN ('{NOTE_SOURCES['l2_spd'].when_unlisted}', '{BLOCKER_SHEETS['spd'].default}')"


def _build_sub_code_expr(code: str, **conditions: str) -> str:
    """Build SQL that appends the first matching suffix to the status code, or yields null if none matches."""
    return case_when(
        (
            (condition, literal(code + suffix))
            for suffix, condition in conditions.items()
        ),
        "NULL",
    )


def _build_pay_run_sub_code_expr(code: str, approval_column: str) -> str:
    return _build_sub_code_expr(
        code,
        a=f"{approval_column} = 'Pay'",
        b=f"{approval_column} = 'On Hold'",
        c=f"{approval_column} = 'Reject'",
        d=OTHERWISE,
    )


def _build_unreleased_condition(party: str, at_sea: bool = False) -> str:
    return f"{party}_telex = 'Not Released'" + (
        " AND arrived_at IS NULL" if at_sea else ""
    )


# Sub-status expression for each status code. Unlisted statuses have no suffix.
SUB_CODES = {
    "01": _build_sub_code_expr(
        "01", a="final_status = 'Pending Supervisor Approval'", b=OTHERWISE
    ),
    "02": _build_sub_code_expr(
        "02",
        a="NOT on_portal",
        b="supplier_confirmation_status = 'Pending Confirmation'",
        c="supplier_confirmation_status = 'Rejected'",
    ),
    "04": "substring_index(portal_status, '.', 1)",
    "05": _build_pay_run_sub_code_expr("05", "payrun_status"),
    "06": "packaging_code",
    "07": _build_sub_code_expr("07", a="label_pending = 'Missing'", b=OTHERWISE),
    "09": "CASE prd_decision WHEN 'No Delay' THEN '09' WHEN 'SM Action Pending' THEN '09a' ELSE '09b' END",
    "10": _build_sub_code_expr(
        "10", a="prd_reconfirmation IS DISTINCT FROM 'Yes'", b=OTHERWISE
    ),
    "11": _build_sub_code_expr(
        "11",
        a="batch_compliance <> 'Approved'",
        b="hs_status = 'HS Code Missing'",
        c=OTHERWISE,
    ),
    "13": _build_sub_code_expr("13", a=_TO_MARKETPLACE_WAREHOUSE, b=OTHERWISE),
    "14": "coalesce(substring_index(signoff, '.', 1), '14a')",
    "16": _build_pay_run_sub_code_expr("16", "batch_approval"),
    "17": _build_sub_code_expr("17", a="qc_state = 'Not Scheduled'", b=OTHERWISE),
    "19": _build_sub_code_expr(
        "19",
        c="spd IS NOT NULL",
        a="form_status = 'Not Sent'",
        b=_NO_REASON_FOR_SPD,
        d=OTHERWISE,
    ),
    "20": _build_sub_code_expr(
        "20",
        a="batch_qc_pending",
        b="batch_incoterms = 'FOB' AND fob_date IS NULL",
        c=OTHERWISE,
    ),
    "21": _build_sub_code_expr(
        "21",
        a="batch_incoterms IN ('DDP', 'DAP') OR fob_date < run_ts",
        b="fob_date < run_ts + INTERVAL 2 DAYS",
        c=OTHERWISE,
    ),
    "22": _build_sub_code_expr("22", a="batch_pickup_at IS NOT NULL", c=OTHERWISE),
    "23": _build_sub_code_expr("23", a="gate_in_at IS NULL", b=OTHERWISE),
    "24": _build_sub_code_expr("24", a="shipping_status = 'Not Shipped'", b=OTHERWISE),
    "25": _build_sub_code_expr(
        "25", a="shipped_at > run_ts - INTERVAL 5 DAYS", b=OTHERWISE
    ),
    "26": _build_pay_run_sub_code_expr("26", "inb_approval"),
    "27": _build_pay_run_sub_code_expr("27", "inb_approval"),
    "28": _build_sub_code_expr(
        "28",
        a=_build_unreleased_condition("supplier", at_sea=True),
        b=_build_unreleased_condition("sm", at_sea=True),
        c=_build_unreleased_condition("ffw", at_sea=True),
        d=_build_unreleased_condition("supplier"),
        e=_build_unreleased_condition("sm"),
        f=_build_unreleased_condition("ffw"),
        g=OTHERWISE,
    ),
    "29": _build_sub_code_expr(
        "29", c="batch_incoterms = 'DDP'", a=_TO_MARKETPLACE_WAREHOUSE, b=OTHERWISE
    ),
    "30": _build_sub_code_expr("30", a=_TO_MARKETPLACE_WAREHOUSE, b=OTHERWISE),
    "31": _build_sub_code_expr("31", a=_TO_MARKETPLACE_WAREHOUSE, b=OTHERWISE),
}

SUB_STATUS = ColumnGroup(
    needs=[CURRENT_STATUS, PORTAL_LISTING, READY_DATE, BOOKING_FORM, TRACKER_NOTES],
    reads=["wh_type"],
    rules={
        "sub_code": select_by_index(
            "step_no", (SUB_CODES.get(step.code, literal(step.code)) for step in STEPS)
        )
    },
)
