"""Line attributes: classification, portal listing, vendor managers and ready-date status."""

from __future__ import annotations

from leadline.functions.text import parse_unsigned_int
from leadline.operators.lookups import Lookup
from leadline.report.topics import ORDER_JOIN_KEY, ReportInputs, ColumnGroup
from leadline.trackers.mappings import get_first_per_key
from leadline.warehouse.portal import get_order_events

# Maximum ready-date delay that does not require approval.
_READY_DATE_TOLERANCE = "INTERVAL 7 DAYS"


def _build_portal_listing_lookups(inputs: ReportInputs) -> list[Lookup]:
    portal_orders = (
        get_order_events(inputs.tables["portal_log"]).select("po_number").distinct()
    )
    return [
        Lookup(
            ORDER_JOIN_KEY,
            portal_orders.selectExpr("po_number", "true AS on_portal"),
            {"on_portal": False},
        )
    ]


def _build_classification_lookups(inputs: ReportInputs) -> list[Lookup]:
    memos = get_first_per_key(inputs.mappings, "memo", placement_batch="main_cell")
    priorities = get_first_per_key(inputs.sheets, "priority", priority="main_cell")
    return [
        Lookup(["scm_po_scm_memo"], memos, {"placement_batch": "Other"}),
        Lookup(
            ["concat(coalesce(asin, ''), marketplace_header)"],
            priorities,
            {"priority": "Low"},
        ),
    ]


def _build_vendor_manager_lookups(inputs: ReportInputs) -> list[Lookup]:
    vendor_id = parse_unsigned_int("key_cell")
    vendors = get_first_per_key(
        inputs.mappings, "vendors", vendor_id, cm="cm", sm="sm", vendor_team="main_cell"
    )
    return [Lookup(["vendor_id"], vendors, {"cm": "", "sm": ""})]


PORTAL_LISTING = ColumnGroup(lookups=_build_portal_listing_lookups)

VENDOR_MANAGERS = ColumnGroup(
    reads=["vendor_id"], lookups=_build_vendor_manager_lookups
)

CLASSIFICATION = ColumnGroup(
    reads=["scm_po_scm_memo", "asin", "marketplace_header"],
    lookups=_build_classification_lookups,
    rules={
        "market": "IF(marketplace_header IN ('BR', 'CO', 'MX'), 'LATAM', marketplace_header)"
    },
)

READY_DATE = ColumnGroup(
    reads=["first_prd", "prd", "planned_prd", "accepted_prd", "prd_status"],
    line_rules={"prd_decision": f"""CASE
            WHEN least(CAST(first_prd AS TIMESTAMP_NTZ), prd) <= planned_prd + {_READY_DATE_TOLERANCE} THEN 'No Delay'
            WHEN prd_status IN ('Auto-approved', 'Approved by IM') OR first_prd IS NULL
                OR prd <= CAST(accepted_prd AS TIMESTAMP_NTZ) + {_READY_DATE_TOLERANCE} THEN 'Agreed'
            ELSE 'SM Action Pending' END"""},
)
