-- Compliance, customs code and item block of each open line.
SELECT document_number, line_id, coalesce(c.compliance_status, 'Missing') AS compliance_status,
       CASE WHEN pickup_status = 'Picked' THEN 'Approved'
            WHEN coalesce(batch_id, '') = '' THEN coalesce(c.compliance_status, 'Missing')
            WHEN bool_or(c.compliance_status IS DISTINCT FROM 'Approved') OVER (PARTITION BY batch_id)
                THEN 'Pending Approval'
            ELSE 'Approved' END AS batch_compliance,
       coalesce(h.hs_status, 'HS Code Missing') AS hs_status, coalesce(m.block_action, 'No Blocker') AS md_blocker
FROM open_order_lines o
JOIN line_logistics_status USING (document_number, line_id)
LEFT JOIN compliance_records c
    ON c.item = upper(o.item) AND c.market = marketplace_header AND c.vendor_code = vendor_id::VARCHAR
LEFT JOIN (SELECT item, market, arg_min(hs_status, row_id) AS hs_status FROM hs_code_status GROUP BY ALL) h
    ON h.item = o.item AND h.market = marketplace_header
LEFT JOIN master_data_blockers m ON m.item = o.item AND m.market_place = marketplace_header
