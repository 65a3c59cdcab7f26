"""Define the 35 workflow steps and their pending conditions, and derive each line's current step."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from leadline.functions.sql import array_of, literal
from leadline.report.clearances import (
    BATCH_COMPLIANCE,
    COMPLIANCE,
    INSPECTION,
    ITEM_DATA,
    LABELS,
    PACKING_LIST,
)
from leadline.report.logistics import BATCH, MOVEMENT
from leadline.report.payments import (
    BATCH_PAYMENT,
    DEPOSIT,
    LINE_PAYMENT,
    SHIPMENT_PAYMENT,
)
from leadline.report.releases import CARGO_RELEASE
from leadline.report.topics import ColumnGroup


class Step(NamedTuple):
    """A workflow step: code, display name and SQL pending predicate. A null result is treated as false."""

    code: str
    name: str
    is_pending: str

    @property
    def flag(self) -> str:
        return f"f_{self.code.lower()}"

    @property
    def title(self) -> str:
        return f"{self.code}. {self.name}"


_HAS_DEPOSIT = "pi_pct IS DISTINCT FROM 0"
_DEPOSIT_UNAPPROVED = f"{_HAS_DEPOSIT} AND ledger_status = 'Not Submitted' AND portal_status NOT LIKE '05%'"
_ALL_PREPAID = "pi_pct <=> 100 AND line_payment = 'Paid'"
_DEPOSIT_UNPAID = (
    f"{_HAS_DEPOSIT} AND ledger_status <> 'Paid In Full' AND NOT ({_ALL_PREPAID})"
)
_BUYER_MANAGED_FREIGHT = "coalesce(batch_incoterms, '') NOT IN ('DAP', 'DDP')"
_UNDELIVERED = "substatus IS DISTINCT FROM 'Delivered'"
_BALANCE_UNPAID = f"{_UNDELIVERED} AND inb_type = 'BL' AND inb_payment = 'Not Paid'"
_RECEIVED = "coalesce(shipment_status, '') IN ('Received', 'Partially Received')"


def _not_within_days(column: str, days: int) -> str:
    return f"({column} IS NULL OR {column} > run_ts + INTERVAL {days} DAYS)"


ORDERING_STEPS = (
    Step("A", "Anti PO Line", "considered_for_anti_po = 'Yes'"),
    Step("B", "Compliance Blocked", "compliance_status IN ('Blocked', 'Missing')"),
    Step("C", "Shipped", "production_status = 'Shipped'"),
    Step("D", "Master Data Blocker", "md_blocker <> 'No Blocker'"),
    Step(
        "01",
        "PO Approval Pending",
        "final_status IN ('Pending Supervisor Approval', 'Rejected By Supervisor')",
    ),
    Step(
        "02",
        "Supplier Confirmation Pending",
        "supplier_confirmation_status IS DISTINCT FROM 'Confirmed'",
    ),
    Step(
        "03", "PI Upload Pending", f"{_DEPOSIT_UNAPPROVED} AND portal_status LIKE '03%'"
    ),
    Step("04", "PI Approval Pending", _DEPOSIT_UNAPPROVED),
    Step("05", "PI Payment Pending", f"({_DEPOSIT_UNAPPROVED}) OR ({_DEPOSIT_UNPAID})"),
)
PRODUCTION_STEPS = (
    Step("06", "Packaging Pending", "packaging_pending"),
    Step("07", "Transparency Label Pending", "label_needed AND label_pending <> 'No'"),
    Step("08", "PRD Pending", "prd IS NULL"),
    Step("09", "Under Production", _not_within_days("prd", 24)),
    Step(
        "10",
        "PRD Confirmation Pending",
        f"{_not_within_days('prd', 21)} OR prd_reconfirmation IS DISTINCT FROM 'Yes'",
    ),
    Step(
        "11",
        "IM Sign-Off Pending",
        "NOT (im_line_signoff <=> 'Yes' AND batch_compliance = 'Approved' AND hs_status = 'Available')",
    ),
    Step(
        "12",
        "Ready for Batching Pending",
        "coalesce(production_status, '') NOT IN ('Ready for batching', 'Cargo Picked(SM)')",
    ),
    Step("13", "Batch Creation Pending", "coalesce(batch_id, '') = ''"),
    Step("14", "SM Sign-Off Pending", "signoff IS DISTINCT FROM 'Signed-Off'"),
)
PICKUP_STEPS = (
    Step(
        "15",
        "CI Approval Pending",
        "batch_type <> 'BL' AND batch_submission = 'Not Submitted'",
    ),
    Step(
        "16", "CI Payment Pending", "batch_type <> 'BL' AND batch_payment = 'Not Paid'"
    ),
    Step(
        "17",
        "QC Schedule Pending",
        f"batch_qc_pending AND {_not_within_days('max_qc_date', -1)}",
    ),
    Step(
        "18",
        "FFW Booking Missing",
        f"{_BUYER_MANAGED_FREIGHT} AND booking_status = 'Not Booked'",
    ),
    Step("19", "Supplier Pickup Date Pending", _not_within_days("spd", 7)),
    Step(
        "20",
        "Pre Pickup Check",
        f"batch_qc_pending OR IF(batch_incoterms = 'FOB', fob_date IS NULL, {_not_within_days('spd', 0)})",
    ),
    Step("21", "FOB Pickup Pending", "batch_incoterms IN ('FOB', 'DAP', 'DDP')"),
    Step("22", "Non FOB Pickup Pending", "true"),
)
TRANSIT_STEPS = (
    Step("23", "INB Creation Pending", "shipment_number IS NULL"),
    Step("24", "Mark In-Transit Pending", "shipment_status = 'To Be Shipped'"),
    Step(
        "25",
        "BL Approval Pending",
        "inb_type = 'BL' AND inb_submission = 'Not Submitted'",
    ),
    Step(
        "26",
        "BL Payment Pending - In Transit",
        f"{_BALANCE_UNPAID} AND arrived_at IS NULL",
    ),
    Step("27", "BL Payment Pending - Arrived", _BALANCE_UNPAID),
    Step(
        "28",
        "Telex Release Pending",
        f"""{_UNDELIVERED} AND shipment_method = 'Ocean' AND {_BUYER_MANAGED_FREIGHT}
            AND (arrived_at IS NULL OR ffw_telex <> 'Released')""",
    ),
    Step("29", "Stock Delivery Pending", _UNDELIVERED),
    Step("30", "Stock Receiving Pending", f"NOT {_RECEIVED}"),
    Step("31", "Dispute - PO Closing Pending", _RECEIVED),
)
STEPS = ORDERING_STEPS + PRODUCTION_STEPS + PICKUP_STEPS + TRANSIT_STEPS


def _build_flag_rules(
    mask_column: str, steps: Sequence[Step], precondition: str = "true"
) -> dict[str, str]:
    """Build rules for a bitmask with bit n set when ``STEPS[n]`` is pending, plus a boolean flag per step."""
    mask_expr = " | ".join(
        f"IF({step.is_pending}, {1 << STEPS.index(step)}L, 0L)" for step in steps
    )
    flag_rules = {
        step.flag: f"getbit({mask_column}, {STEPS.index(step)}) = 1" for step in steps
    }
    return {mask_column: f"IF({precondition}, {mask_expr}, 0L)", **flag_rules}


def _build_pre_pickup_flag_rules(
    mask_column: str, steps: Sequence[Step]
) -> dict[str, str]:
    """Build flag rules for steps that no longer count as pending once the goods are picked up."""
    return _build_flag_rules(mask_column, steps, "pickup_status <> 'Picked'")


ORDERING_FLAGS = ColumnGroup(
    needs=[MOVEMENT, COMPLIANCE, ITEM_DATA, DEPOSIT, LINE_PAYMENT],
    reads=[
        "considered_for_anti_po",
        "production_status",
        "final_status",
        "supplier_confirmation_status",
    ],
    rules=_build_pre_pickup_flag_rules("ordering_mask", ORDERING_STEPS),
)
PRODUCTION_FLAGS = ColumnGroup(
    needs=[MOVEMENT, LABELS, BATCH_COMPLIANCE, ITEM_DATA, PACKING_LIST],
    reads=["prd", "prd_reconfirmation", "im_line_signoff", "production_status"],
    rules=_build_pre_pickup_flag_rules("production_mask", PRODUCTION_STEPS),
)
PICKUP_FLAGS = ColumnGroup(
    needs=[MOVEMENT, BATCH_PAYMENT, INSPECTION],
    rules=_build_pre_pickup_flag_rules("pickup_mask", PICKUP_STEPS),
)
TRANSIT_FLAGS = ColumnGroup(
    needs=[BATCH, SHIPMENT_PAYMENT, CARGO_RELEASE],
    rules=_build_flag_rules("transit_mask", TRANSIT_STEPS),
)

_STEP_CODES = array_of(literal(step.code) for step in STEPS)
_DISPUTE_INDEX = len(STEPS) - 1
_LOWEST_SET_BIT_INDEX = "bit_count(~pending_mask & (pending_mask - 1))"

# The current status is the first pending step (the lowest set bit). A received line that is still open is in dispute,
# regardless of other pending steps. The report reads only the masks, so its query plan has no per-flag columns.
CURRENT_STATUS = ColumnGroup(
    needs=[ORDERING_FLAGS, PRODUCTION_FLAGS, PICKUP_FLAGS, TRANSIT_FLAGS],
    rules={
        "pending_mask": "ordering_mask | production_mask | pickup_mask | transit_mask",
        "pending_codes": f"filter({_STEP_CODES}, (code, bit) -> getbit(pending_mask, bit) = 1)",
        "step_no": f"IF(getbit(pending_mask, {_DISPUTE_INDEX}) = 1, {_DISPUTE_INDEX}, {_LOWEST_SET_BIT_INDEX})",
        "status_code": f"{_STEP_CODES}[step_no]",
        "current_status": f"{array_of(literal(step.title) for step in STEPS)}[step_no]",
    },
)
