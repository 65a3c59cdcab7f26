-- The first open milestone row of each open line.
SELECT o.document_number, o.line_id, o.line_ref,
       s.* EXCLUDE (row_id, po_number, item, line_id, final_status, scm_po_scm_memo, batch_spd, qi_date),
       pickup.parsed AS batch_spd, inspection.parsed AS qi_date,
       if(try_cast(regexp_extract(s.supplier_payment_terms, '(\d+)% PI', 1) AS DOUBLE) > 0, 1, 0) AS pi_applicable,
       if(try_cast(regexp_extract(s.supplier_payment_terms, '(\d+)% CI', 1) AS DOUBLE) > 0, 1, 0) AS ci_applicable,
       if(s.planned_prd IS NULL OR po_created_date IS NULL, 50,
          greatest(s.planned_prd::DATE - po_created_date::DATE - 15, 24))::INT AS plt,
       coalesce(o.incoterms, '') AS inco
FROM open_order_lines o
JOIN stage_dates s ON s.po_number = o.document_number AND s.item = o.item AND s.line_id = o.line_id
LEFT JOIN typed_date_parse pickup ON pickup.row_id = s.row_id AND pickup.column_name = 'batch_spd'
LEFT JOIN typed_date_parse inspection ON inspection.row_id = s.row_id AND inspection.column_name = 'qi_date'
WHERE s.final_status NOT IN ('Closed', 'Legacy Closed', 'Fully Billed')
  AND s.scm_po_scm_memo IS DISTINCT FROM 'import_ic_flow'
QUALIFY row_number() OVER (PARTITION BY o.document_number, o.line_id ORDER BY s.row_id) = 1
