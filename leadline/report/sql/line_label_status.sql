-- Packaging and unit labels of each open line.
SELECT document_number, line_id, p.main_cell IS DISTINCT FROM 'Labels Not Required' AS packaging_pending,
       CASE p.main_cell WHEN 'Labels Not Required' THEN NULL WHEN 'EAN Pending' THEN '06a'
            WHEN 'Compliance Check Pending' THEN '06c' WHEN 'Label Creation Pending' THEN '06d'
            WHEN 'Compliance Approval Pending' THEN '06e' WHEN 'NPD 1st PO' THEN '06f' ELSE '06b' END AS packaging_code,
       EXISTS (SELECT 1 FROM tracker_ingest m WHERE m.sheet = 'transparency_master' AND m.key_cell = asin)
           AS label_needed,
       CASE WHEN t.row_id IS NULL THEN 'Missing' WHEN t.main_cell = 'Pending' THEN 'Yes' ELSE 'No' END AS label_pending
FROM open_order_lines
LEFT JOIN tracker_ingest p ON p.sheet = 'packaging' AND p.is_first AND p.key_cell = concat(document_number, item)
LEFT JOIN tracker_ingest t ON t.sheet = 'transparency' AND t.is_last AND t.key_cell = concat(document_number, item)
