-- The newest snapshot of each line, if it is open.
SELECT document_number, line_id, document_number || coalesce(item, '') || line_id AS line_ref, id,
       CASE WHEN regexp_full_match(date_created, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
            THEN try_strptime(date_created, '%d.%m.%Y %H:%M')::DATE END AS date_created,
       subsidiary_no_hierarchy, scm_associated_brands, po_vendor,
       try_cast(regexp_extract(po_vendor, '^(\d{1,18})( |$)', 1) AS BIGINT) AS vendor_id,
       supplier_confirmation_status, final_status, scm_po_scm_memo, marketplace_header, supplier_payment_terms,
       incoterms, item, asin, quantity, quantity_fulfilled, quantity_on_shipments, quantity_billed, item_rate,
       currency, item_rate_eur, amount_foreign_currency,
       CASE WHEN regexp_full_match(first_prd, '\d\d\.\d\d\.\d{4}')
            THEN try_strptime(first_prd, '%d.%m.%Y')::DATE END AS first_prd,
       prd, planned_prd,
       CASE WHEN regexp_full_match(accepted_prd, '\d\d\.\d\d\.\d{4}')
            THEN try_strptime(accepted_prd, '%d.%m.%Y')::DATE END AS accepted_prd,
       prd_status, confirmed_crd, quality_control_date, quality_control_status, im_line_signoff, sm_line_signoff,
       production_status, batch_id, wh_type, considered_for_anti_po, prd_reconfirmation, prd_change_reason,
       invoice_number, invoice_status, historical_anti_po, pending_units, pending_value
FROM (SELECT * FROM line_snapshots
      QUALIFY snapshot_datetime = max(snapshot_datetime) OVER (PARTITION BY document_number, line_id))
WHERE is_open
QUALIFY row_number() OVER (PARTITION BY document_number, line_id ORDER BY row_id DESC) = 1
