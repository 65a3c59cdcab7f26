"""Source table schemas, declared as mappings from column name to Spark SQL type.

``row_id`` (``sequence_number`` in the portal log) is a row's position within its load or sheet.
It defines the row order, and rows with the same value are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

# Date columns recording when a line completed each workflow step, in workflow order.
MILESTONES = tuple(
    """po_created_date po_approval_date supplier_confirmation_date pi_invoice_approval_date pi_payment_date
    receive_first_prd_date prd_reconfirmed_date po_im_date_value po_sm_date_value batch_created_ts sm_signoff_ts
    ci_invoice_approval_date ci_payment_date qc_schedule_date ffw_booking_ts spd_ts stock_pickup_date
    shipment_creation_date shipment_in_transit_date bi_invoice_approval_date bi_payment_date
    ffwp_telex_release_date shipment_stock_delivery_date item_receipt_date actual_cargo_pick_up_date
    actual_shipping_date actual_arrival_date actual_delivery_date""".split()
)
PLANNED_DATES = ("first_prd_date", "final_prd_date", "planned_prd")
MANUAL_ENTRY_DATES = ("batch_spd", "qi_date")

# The load timestamp column of each history table.
LOAD_TIME_COLUMNS = {
    "po_snapshots": "snapshot_datetime",
    "portal_log": "snapshot_date",
    "vendor_bills": "snapshot_date",
}


def _typed(**names_by_type: str) -> dict[str, str]:
    return {
        name: sql_type
        for sql_type, names in names_by_type.items()
        for name in names.split()
    }


SCHEMAS: dict[str, dict[str, str]] = {
    "po_snapshots": _typed(
        bigint="""row_id id line_id po_line_unique_key quantity quantity_fulfilled quantity_on_shipments
            quantity_billed""",
        string="""document_number date_created subsidiary_no_hierarchy scm_associated_brands po_vendor
            supplier_confirmation_status final_status scm_po_scm_memo marketplace_header supplier_payment_terms
            incoterms item asin currency first_prd accepted_prd prd_status quality_control_status im_line_signoff
            sm_line_signoff production_status batch_id wh_type considered_for_anti_po prd_reconfirmation
            prd_change_reason invoice_number invoice_status historical_anti_po""",
        double="item_rate item_rate_eur amount_foreign_currency",
        timestamp_ntz="snapshot_datetime prd planned_prd confirmed_crd quality_control_date",
    ),
    "stage_dates": _typed(
        bigint="row_id line_id",
        string="""po_number item final_status scm_po_scm_memo batch_id shipment_number supplier_payment_terms
            historical_anti_po batch_spd qi_date""",
        timestamp_ntz=" ".join(MILESTONES + PLANNED_DATES),
    ),
    "batch_lines": _typed(
        bigint="row_id",
        string="batch_id po_number vp_booking_status freight_forwarder incoterms shipment_method scrd_delay_reasons",
        timestamp_ntz="""scr_date ccrd_by_freight cfs_cut_off expected_pickup_date actual_pickup_date gate_in_date
            expected_shipping_date actual_shipping_date""",
    ),
    "shipment_headers": _typed(
        bigint="row_id",
        string="""shipment_number freight_forwarder external_document_number status substatus market_place
            scm_destination_warehouse shipment_method shipment_type telex_release_date gross_volume_cbm""",
        double="net_volume_cbm",
        timestamp_ntz="""snapshot_date date_created cargo_ready_date expected_pick_up_date actual_cargo_pick_up_date
            expected_shipping_date actual_shipping_date expected_arrival_date actual_arrival_date
            expected_delivery_date actual_delivery_date""",
    ),
    "shipment_lines": _typed(
        bigint="row_id po_line_unique_key quantity_expected quantity_received quantity_remaining_to_be_received",
        string="shipment_number po join_key item vendor scm_associated_brand",
        timestamp_ntz="snapshot_date",
    ),
    "shipment_notes": _typed(
        bigint="row_id",
        string="shipment_number field_name old_value new_value",
        timestamp_ntz="changed_at",
    ),
    "portal_log": _typed(
        bigint="sequence_number",
        string="""log_name po_number vendor_id_po_number invoice_type_invoice_id shipment_batch_id_pl_id created_date
            status telex_status auto_comments""",
        timestamp_ntz="approximate_ts snapshot_date",
    ),
    "vendor_bills": _typed(
        bigint="row_id po_line_unique_key quantity",
        string="feed bill_number status s_c_po",
        double="amount_eur",
        timestamp_ntz="snapshot_date",
    ),
    "product_master": {
        **_typed(
            bigint="row_id",
            string="item product_name hs_code_eu hs_code_uk hs_code_us hs_code_ca",
        ),
        "market_states": "array<struct<market_place:string,snapshot_date:timestamp_ntz,operating_status:string,"
        "block_reason_code:string,stock_impact:string>>",
        "compliance": "array<struct<marketplace:string,vendor:string,compliance_status:string,test_results:string>>",
    },
    "tracker_rows": _typed(
        bigint="row_id",
        string="sheet key_cell main_cell side_cell note",
        date="sheet_date",
    ),
    "mapping_rows": {
        **_typed(
            bigint="row_id",
            string="sheet key_cell main_cell reporting_status accountable responsible cm sm",
            int="buffer_days keep_future",
        ),
        "conditions": "array<struct<col:string,op:string,val:string>>",
    },
    "stage_config": {
        **_typed(
            string="stage_id stage_name actual_field fallback_field team_owner process_type",
            int="lead_days",
            boolean="adds_plt critical_path",
        ),
        "not_before": "struct<source:string,shift_days:int>",
        "preceded_by": "array<struct<source:string,shift_days:int,only_if:string>>",
    },
    "stage_formulas": _typed(
        string="stage_id stage_name team_owner actual_formula preceding_formula lead_formula fallback_formula",
        boolean="critical_path",
    ),
    "item_cartons": _typed(
        bigint="row_id units_per_carton",
        string="item vendor_code",
        double="net_kg gross_kg volume_cbm",
    ),
    "party_addresses": _typed(bigint="row_id", string="role party_key address"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
