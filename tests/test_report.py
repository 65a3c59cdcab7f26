"""Tests for the full order lifecycle and the rules that derive days late from order status."""

from __future__ import annotations

import pytest
from leadline.lateness.management import build_ageing_summary
from leadline.report.steps import STEPS
from leadline.trackers.gates import SUPPLIER_RELEASED
from tests.builders import at, event_row, rows_of, sheet_row, snapshot_row, table

# Successive updates to one order, as (record type, updated fields, expected sub code after the update).
ORDER_LIFECYCLE = [
    ("line", {"considered_for_anti_po": "Yes", "production_status": "Shipped"}, "A"),
    ("line", {"considered_for_anti_po": "No"}, "B"),
    ("compliance", {"compliance_status": " Approved "}, "C"),
    ("line", {"production_status": None}, "D"),
    ("block", {"stock_impact": "None"}, "01a"),
    ("line", {"final_status": "Rejected By Supervisor"}, "01b"),
    ("line", {"final_status": "Pending Receipt"}, "02a"),
    ("order event", {}, None),
    ("line", {"supplier_confirmation_status": "Pending Confirmation"}, "02b"),
    ("line", {"supplier_confirmation_status": "Rejected"}, "02c"),
    ("line", {"supplier_confirmation_status": "Confirmed"}, "03"),
    ("invoice event", {"status": "uploaded"}, "04a"),
    ("invoice event", {"status": "accepted"}, "04b"),
    ("deposit", {"status": "Open"}, "05d"),
    ("payrun", {"main_cell": "Reject"}, "05c"),
    ("payrun", {"main_cell": " On Hold"}, "05b"),
    ("deposit", {"status": "Paid In Full"}, "06b"),
    ("packaging", {"main_cell": "EAN Pending"}, "06a"),
    ("packaging", {"main_cell": "Labels Not Required"}, "07a"),
    ("transparency", {"main_cell": "Pending"}, "07b"),
    ("transparency", {"main_cell": None}, "08"),
    ("line", {"prd": at("2025-07-10"), "planned_prd": at("2025-07-03")}, "09"),
    ("line", {"prd": at("2025-07-11"), "first_prd": "11.07.2025"}, "09a"),
    ("line", {"accepted_prd": "04.07.2025"}, "09b"),
    ("line", {"prd": at("2025-07-09")}, "10a"),
    ("line", {"prd_reconfirmation": "Yes"}, "10b"),
    ("line", {"prd": at("2025-07-06")}, "11b"),
    ("product", {"hs_code_eu": "940360"}, "11c"),
    ("line", {"im_line_signoff": "Yes"}, "12"),
    ("line", {"production_status": "Ready for batching"}, "13b"),
    ("line", {"wh_type": "AMZ"}, "13a"),
    ("batch", {"incoterms": "FOB"}, "14a"),
    ("packing event", {"status": "uploaded"}, "14b"),
    ("packing event", {"status": "accepted-sm"}, "14c"),
    ("packing event", {"status": "accepted-ffw"}, "15"),
    ("invoice", {}, "16b"),
    ("payrun", {"main_cell": "Pay"}, "16a"),
    ("line", {"invoice_status": "Bill:Paid In Full"}, "17a"),
    ("line", {"quality_control_date": at("2025-06-14 00:01")}, "17b"),
    ("line", {"quality_control_date": at("2025-06-14")}, "18"),
    ("batch", {"freight_forwarder": "Carrier"}, "19a"),
    ("booking_form", {}, "19b"),
    ("spd", {"main_cell": "No truck"}, "19d"),
    ("batch", {"scr_date": at("2025-06-23")}, "19c"),
    ("batch", {"scr_date": at("2025-06-22")}, "20a"),
    ("line", {"quality_control_status": "3 Passed"}, "20b"),
    ("batch", {"cfs_cut_off": at("2025-06-17")}, "21c"),
    ("batch", {"cfs_cut_off": at("2025-06-15")}, "21b"),
    ("batch", {"cfs_cut_off": at("2025-06-14")}, "21a"),
    ("batch", {"incoterms": "EXW"}, "20c"),
    ("batch", {"scr_date": at("2025-06-15")}, "22c"),
    ("batch", {"actual_pickup_date": at("2025-06-15")}, "22a"),
    ("batch", {"actual_pickup_date": at("2025-06-14")}, "23a"),
    ("batch", {"gate_in_date": at("2025-06-14")}, "23b"),
    ("shipment", {"status": "To Be Shipped", "shipment_method": "Ocean"}, "24a"),
    ("shipment", {"actual_shipping_date": at("2025-06-11")}, "24b"),
    (
        "line",
        {
            "supplier_payment_terms": "100% BL 0d",
            "invoice_number": "",
            "invoice_status": None,
        },
        "24b",
    ),
    ("shipment", {"status": "In Transit"}, "25a"),
    ("shipment", {"actual_shipping_date": at("2025-06-10")}, "25b"),
    ("line", {"invoice_number": "Bill #other"}, "26d"),
    ("shipment", {"actual_arrival_date": at("2025-06-14")}, "27d"),
    ("line", {"supplier_payment_terms": "100% BL 45d"}, "28d"),
    ("telex_supplier", {"main_cell": SUPPLIER_RELEASED}, "28e"),
    (
        "packing event",
        {"telex_status": "uploaded", "created_date": "2025-06-12 08:00:00"},
        "28f",
    ),
    ("shipment", {"actual_arrival_date": None}, "28c"),
    ("shipment", {"telex_release_date": "13.06.2025"}, "28g"),
    ("shipment", {"actual_arrival_date": at("2025-06-14")}, "29a"),
    ("batch", {"incoterms": "DDP"}, "29c"),
    ("shipment", {"substatus": "Delivered"}, "30a"),
    ("shipment", {"status": "Partially Received", "substatus": None}, "31a"),
]


def source_rows(number: int, records: dict[str, dict]):
    """Yield (table name, row) pairs for one order, applying the field overrides in `records`."""
    order = f"PO{number:06d}"
    item = f"I{number}"
    batch = f"BATCH{number:07d}"
    shipment = f"S{number}"
    snapshot = {"snapshot_date": at("2025-06-01")}
    line = {
        "item": item,
        "po_line_unique_key": number,
        "asin": "LISTING",
        "po_vendor": "7 Vendor",
        "marketplace_header": "Pan-EU",
        "final_status": "Pending Supervisor Approval",
        "supplier_payment_terms": "30% PI 0d 70% CI 0d 0% BL 0d",
        "batch_id": batch if "batch" in records else "",
        "invoice_number": f"Bill #{number}" if "invoice" in records else None,
    }
    block = {
        "market_place": "Pan-EU",
        "block_reason_code": "X",
        "stock_impact": "On Hold",
        **records.get("block", {}),
    }
    compliance = {
        "marketplace": "DE",
        "vendor": "7 Vendor",
        **records.get("compliance", {}),
    }
    templates = {
        "line": ("po_snapshots", snapshot_row(order, **line)),
        "product": (
            "product_master",
            {"item": item, "market_states": [block], "compliance": [compliance]},
        ),
        "order event": (
            "portal_log",
            event_row("order", "2025-06-01", po_number=order),
        ),
        "invoice event": (
            "portal_log",
            event_row("invoice", "2025-06-01", vendor_id_po_number=f"7#{order}"),
        ),
        "packing event": (
            "portal_log",
            event_row(
                "packing_list", "2025-06-01", shipment_batch_id_pl_id=f"{batch}#1"
            ),
        ),
        "deposit": (
            "vendor_bills",
            {
                "feed": "prepayment",
                "bill_number": f"D{number}",
                "s_c_po": order,
                **snapshot,
            },
        ),
        "batch": ("batch_lines", {"batch_id": batch}),
        "shipment": ("shipment_headers", {"shipment_number": shipment, **snapshot}),
        "payrun": ("tracker_rows", sheet_row("payrun", str(number), side=order)),
        "packaging": ("tracker_rows", sheet_row("packaging", order + item)),
        "transparency": ("tracker_rows", sheet_row("transparency", order + item)),
        "booking_form": ("tracker_rows", sheet_row("booking_form", batch)),
        "spd": ("tracker_rows", sheet_row("spd", batch)),
        "telex_supplier": (
            "tracker_rows",
            sheet_row("telex_supplier", shipment, side=batch),
        ),
    }
    yield "shipment_lines", {
        "shipment_number": shipment,
        "po": order,
        "item": item,
        "po_line_unique_key": number,
    }
    yield "tracker_rows", sheet_row("ffw_blockers", batch, "No container")
    for record_type in templates.keys() & records.keys():
        table_name, row = templates[record_type]
        yield table_name, {**row, **records[record_type]}


def test_ageing_summary_returns_grand_total_for_empty_backlog(spark):
    string_fields = "reporting_status string, final_team string, days_bucket string, document_number string"
    empty_df = spark.createDataFrame(
        [], f"{string_fields}, pending_units bigint, pending_value double"
    )
    assert rows_of(build_ageing_summary(empty_df)) == [
        (0, None, None, None, 0, 0, 0, 0.0)
    ]
