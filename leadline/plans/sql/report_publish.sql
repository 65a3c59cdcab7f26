-- The headline columns of the export, as they read back.
SELECT document_number, line_id, nullif(COLUMNS(['po_vendor', 'scm_po_scm_memo']), ''),
       strftime(COLUMNS(['date_created', 'first_prd', 'prd', 'planned_prd', 'confirmed_crd', 'quality_control_date']),
                '%d.%m.%Y'),
       item_rate_eur::VARCHAR::DECIMAL(22, 2) AS item_rate_eur, pending_units::DECIMAL(22, 2) AS pending_units,
       pending_value::VARCHAR::DECIMAL(22, 2) AS pending_value,
       nullif(COLUMNS(['status_code', 'sub_code', 'blocker', 'contact', 'days_bucket']), '')
FROM delivery_report
JOIN (SELECT document_number, line_id, days_bucket FROM days_late_view) USING (document_number, line_id)
