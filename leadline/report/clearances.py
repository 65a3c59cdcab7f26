"""Pre-shipment clearances: inspection, compliance, item data and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadline.functions.sql import literal, map_values_sql
from leadline.operators.lookups import Lookup
from leadline.report.logistics import MOVEMENT
from leadline.report.topics import (
    BATCH_JOIN_KEY,
    ITEM_MARKET_JOIN_KEY,
    ReportInputs,
    ColumnGroup,
)
from leadline.warehouse.products import get_latest_market_blocks

# Sub-status code for each packaging sheet state. Unmapped or missing states default to 06b (check pending).
PACKAGING_CODES = {
    "EAN Pending": "06a",
    "Compliance Check Pending": "06c",
    "Label Creation Pending": "06d",
    "Compliance Approval Pending": "06e",
    "NPD 1st PO": "06f",
    "Labels Not Required": None,
}


def _build_compliance_lookups(inputs: ReportInputs) -> list[Lookup]:
    statuses = inputs.extracts.compliance_records.select(
        "item", "market", "vendor_code", "compliance_status"
    )
    join_key = ["upper(item)", "marketplace_header", "CAST(vendor_id AS STRING)"]
    return [Lookup(join_key, statuses, {"compliance_status": "Missing"})]


def _build_item_data_lookups(inputs: ReportInputs) -> list[Lookup]:
    first_status = F.min_by("hs_status", "row_id").alias("hs_status")
    hs_statuses = inputs.extracts.hs_code_status.groupBy("item", "market").agg(
        first_status
    )
    # Items on open lines are on order by definition, so the snapshots do not need a second scan.
    blocks = get_latest_market_blocks(inputs.tables["product_master"])
    block_actions = blocks.selectExpr(
        "item", "market_place", "block_action AS md_blocker"
    )
    return [
        Lookup(ITEM_MARKET_JOIN_KEY, hs_statuses, {"hs_status": "HS Code Missing"}),
        Lookup(ITEM_MARKET_JOIN_KEY, block_actions, {"md_blocker": "No Blocker"}),
    ]


def _build_label_lookups(inputs: ReportInputs) -> list[Lookup]:
    sheets = inputs.sheets
    label_states = (
        sheets.where("sheet IN ('packaging', 'transparency')")
        .groupBy("key_cell")
        .agg(
            F.expr(
                "min_by(main_cell, row_id) FILTER (WHERE sheet = 'packaging') AS packaging_state"
            ),
            F.expr(
                "max_by(main_cell <=> 'Pending', row_id) FILTER (WHERE sheet = 'transparency') AS label_requested"
            ),
        )
    )
    enrolled_asins = (
        sheets.where("sheet = 'transparency_master'").select("key_cell").distinct()
    )
    return [
        Lookup(["concat(document_number, coalesce(item, ''))"], label_states),
        Lookup(
            ["asin"],
            enrolled_asins.selectExpr("key_cell", "true AS label_needed"),
            {"label_needed": False},
        ),
    ]


def _build_signoff_lookups(inputs: ReportInputs) -> list[Lookup]:
    return [
        Lookup(
            BATCH_JOIN_KEY,
            inputs.extracts.batch_signoff_status.select("batch_id", "signoff"),
        )
    ]


# The inspection status starts with its stage number; stages 3 and 6 mean the goods are released.
INSPECTION = ColumnGroup(
    reads=["batch_id", "quality_control_status", "quality_control_date"],
    line_rules={
        "qc_stage": "coalesce(try_cast(regexp_extract(quality_control_status, '^[0-9]', 0) AS INT), 1)",
        "qc_pending": "qc_stage NOT IN (3, 6)",
    },
    batch_totals={
        "batch_has_qc_pending": "bool_or(qc_pending)",
        "max_qc_date": "max(quality_control_date)",
    },
    rules={
        "batch_qc_pending": "coalesce(batch_has_qc_pending, true)",
        "qc_state": """CASE WHEN batch_has_qc_pending IS NULL THEN 'No Batch'
                            WHEN max_qc_date IS NULL THEN 'Not Scheduled' ELSE 'Scheduled' END""",
    },
)

COMPLIANCE = ColumnGroup(
    reads=["item", "marketplace_header", "vendor_id"], lookups=_build_compliance_lookups
)

BATCH_COMPLIANCE = ColumnGroup(
    needs=[COMPLIANCE, MOVEMENT],
    batch_totals={
        "batch_verdict": "IF(bool_and(compliance_status = 'Approved'), 'Approved', 'Pending Approval')"
    },
    rules={
        "batch_compliance": "IF(pickup_status = 'Picked', 'Approved', coalesce(batch_verdict, compliance_status))"
    },
)

ITEM_DATA = ColumnGroup(
    reads=["item", "marketplace_header"], lookups=_build_item_data_lookups
)

LABELS = ColumnGroup(
    reads=["item", "asin"],
    lookups=_build_label_lookups,
    line_rules={
        "packaging_code": map_values_sql(
            "packaging_state",
            {state: literal(code) for state, code in PACKAGING_CODES.items()},
            "'06b'",
        ),
        "packaging_pending": "packaging_code IS NOT NULL",
        "label_pending": "CASE label_requested WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'Missing' END",
    },
)

PACKING_LIST = ColumnGroup(reads=["batch_id"], lookups=_build_signoff_lookups)
