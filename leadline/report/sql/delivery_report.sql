-- The finished report. Its text columns, listed last here, show '' for the words that mean null.
SELECT document_number, line_id,
       id, date_created, quantity, quantity_fulfilled, quantity_on_shipments, item_rate_eur, first_prd, prd,
       planned_prd, confirmed_crd, quality_control_date, pending_units, pending_value, batch_qc_pending, fob_date,
       estimated_delivery, vendor_id,
       regexp_replace(COLUMNS([
           'line_ref', 'scm_associated_brands', 'po_vendor', 'supplier_confirmation_status',
           'final_status', 'scm_po_scm_memo', 'marketplace_header', 'supplier_payment_terms', 'incoterms', 'item',
           'asin', 'quality_control_status', 'im_line_signoff', 'sm_line_signoff', 'production_status', 'batch_id',
           'wh_type', 'considered_for_anti_po', 'prd_reconfirmation', 'invoice_number', 'invoice_status', 'market',
           'placement_batch', 'priority', 'cm', 'sm', 'vendor_team', 'line_type', 'line_submission', 'line_payment',
           'batch_type', 'batch_submission', 'batch_payment', 'inb_type', 'inb_submission', 'inb_payment',
           'compliance_status', 'booking_status', 'pickup_status', 'shipping_status', 'shipment_number',
           'shipment_status', 'substatus', 'supplier_telex', 'sm_telex', 'ffw_telex', 'status_code', 'current_status',
           'sub_code', 'sub_status', 'reporting_status', 'blocker', 'contact', 'final_team'
       ]), '^(None|none|NaN|nan|Null|null)$', '')
FROM open_order_lines
JOIN line_attributes USING (document_number, line_id)
JOIN line_payment_status USING (document_number, line_id)
JOIN group_payment_status USING (document_number, line_id)
JOIN line_compliance_status USING (document_number, line_id)
JOIN batch_quality_status USING (document_number, line_id)
JOIN line_shipment_link USING (document_number, line_id)
JOIN line_logistics_status USING (document_number, line_id)
JOIN estimated_delivery_dates USING (document_number, line_id)
JOIN line_telex_status USING (document_number, line_id)
JOIN line_final_blocker USING (document_number, line_id)
JOIN line_ownership USING (document_number, line_id)
JOIN status_names USING (status_code)
