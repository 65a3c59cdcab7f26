"""Logistics columns for each line: batch, shipment, shipping progress and estimated delivery date."""

from __future__ import annotations

from leadline.domain import PLANNED_DELIVERY_DAYS
from leadline.functions.sql import alias_expressions, case_when
from leadline.operators.lookups import Lookup
from leadline.operators.picking import first_per_key
from leadline.report.topics import (
    BATCH_JOIN_KEY,
    LINE_REF_JOIN_KEY,
    ReportInputs,
    ColumnGroup,
)
from leadline.trackers.gates import get_sheet_verdicts

# Map report columns to their source columns in the shipment and batch extracts.
SHIPMENT_COLUMN_MAP = {
    "shipment_number": "shipment_number",
    "shipment_status": "status",
    "substatus": "substatus",
    "shipment_method": "shipment_method",
    "cargo_pickup_at": "actual_cargo_pick_up_date",
    "shipped_at": "actual_shipping_date",
    "arrived_at": "actual_arrival_date",
    "delivered_at": "actual_delivery_date",
}
BATCH_COLUMN_MAP = {
    "batch_incoterms": "incoterms",
    "batch_booking": "booking_status",
    "batch_pickup_at": "actual_pickup_date",
    "gate_in_at": "gate_in_date",
    "batch_shipped_at": "actual_shipping_date",
    "spd": "scr_date",
    "fob_date": "cfs_cut_off",
}

# Days from each milestone to delivery, in priority order; the first non-null milestone is used.
DAYS_TO_DELIVERY = {
    "delivered_at": 0,
    "arrived_at": 15,
    "shipped_at": 40,
    "cargo_pickup_at": 50,
    "gate_in_at": 45,
    "batch_pickup_at": 50,
    "confirmed_crd": 45,
    "planned_prd": PLANNED_DELIVERY_DAYS,
}
DEFAULT_DAYS_TO_DELIVERY = 100


def _build_shipment_lookups(inputs: ReportInputs) -> list[Lookup]:
    first_shipments = first_per_key(
        inputs.extracts.inbound_shipment_lines, ["line_ref"], "row_id"
    )
    return [
        Lookup(
            LINE_REF_JOIN_KEY,
            first_shipments.selectExpr(
                "line_ref",
                *alias_expressions(SHIPMENT_COLUMN_MAP),
                "expected_arrival_date",
            ),
        )
    ]


def _build_batch_lookups(inputs: ReportInputs) -> list[Lookup]:
    batches = inputs.extracts.open_batch_rollup
    return [
        Lookup(
            BATCH_JOIN_KEY,
            batches.selectExpr(
                "batch_id", *alias_expressions(BATCH_COLUMN_MAP), "scrd_delay_reasons"
            ),
        )
    ]


def _build_booking_form_lookups(inputs: ReportInputs) -> list[Lookup]:
    forms = get_sheet_verdicts(inputs.sheets, "booking_form", "verdict")
    return [
        Lookup(
            BATCH_JOIN_KEY,
            forms.selectExpr(
                "key_cell", "verdict IS DISTINCT FROM 'Not Sent' AS form_went_out"
            ),
        )
    ]


SHIPMENT = ColumnGroup(reads=["line_ref"], lookups=_build_shipment_lookups)

BATCH = ColumnGroup(reads=["batch_id"], lookups=_build_batch_lookups)

MOVEMENT = ColumnGroup(
    needs=[SHIPMENT, BATCH],
    rules={
        "has_departed": """shipment_status IN ('In Transit', 'Received', 'Partially Received')
            OR coalesce(batch_shipped_at, shipped_at, arrived_at, delivered_at) IS NOT NULL""",
        "pickup_status": """IF(
            coalesce(batch_pickup_at < run_ts, has_departed OR coalesce(gate_in_at, cargo_pickup_at) IS NOT NULL),
            'Picked', 'Not Picked')""",
        "booking_status": "IF(pickup_status = 'Picked', 'Booked', coalesce(batch_booking, 'Not Booked'))",
        "shipping_status": "IF(shipment_number IS NOT NULL AND has_departed, 'Shipped', 'Not Shipped')",
    },
)

BOOKING_FORM = ColumnGroup(
    needs=[SHIPMENT, BATCH],
    lookups=_build_booking_form_lookups,
    rules={
        "needs_no_form": "batch_incoterms IN ('DDP', 'DAP') OR shipment_method IN ('Truck', 'Air')",
        "form_status": "IF(batch_id <> '' AND (needs_no_form OR form_went_out), 'Sent', 'Not Sent')",
    },
)

DELIVERY_ESTIMATE = ColumnGroup(
    needs=[SHIPMENT, BATCH],
    reads=["confirmed_crd", "planned_prd"],
    rules={
        "estimated_delivery": case_when(
            (
                (f"{milestone} IS NOT NULL", f"CAST({milestone} AS DATE) + {days}")
                for milestone, days in DAYS_TO_DELIVERY.items()
            ),
            f"CAST(run_ts AS DATE) + {DEFAULT_DAYS_TO_DELIVERY}",
        ),
        "basis": case_when(
            (
                (f"{milestone} IS NOT NULL", f"'{milestone}'")
                for milestone in DAYS_TO_DELIVERY
            ),
            "'run_date'",
        ),
    },
)
