-- The number of rows in each extract.
SELECT 'open_order_lines' AS extract_name, count(*) AS row_count FROM open_order_lines
UNION ALL SELECT 'batch_signoff_status', count(*) FROM batch_signoff_status
UNION ALL SELECT 'open_batch_rollup', count(*) FROM open_batch_rollup
UNION ALL SELECT 'inbound_shipment_lines', count(*) FROM inbound_shipment_lines
UNION ALL SELECT 'shipment_telex_rollup', count(*) FROM shipment_telex_rollup
UNION ALL SELECT 'latest_invoice_uploads', count(*) FROM latest_invoice_uploads
UNION ALL SELECT 'prepayment_bill_status', count(*) FROM prepayment_bill_status
UNION ALL SELECT 'first_portal_entry', count(*) FROM first_portal_entry
UNION ALL SELECT 'master_data_blockers', count(*) FROM master_data_blockers
UNION ALL SELECT 'compliance_records', count(*) FROM compliance_records
UNION ALL SELECT 'stage_input_extract', count(*) FROM stage_input_extract
UNION ALL SELECT 'hs_code_status', count(*) FROM hs_code_status
