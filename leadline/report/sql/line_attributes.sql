-- Market, placement group, priority and vendor managers of each open line.
SELECT document_number, line_id,
       if(marketplace_header IN ('BR', 'CO', 'MX'), 'LATAM', marketplace_header) AS market,
       document_number IN (SELECT po_number FROM first_portal_entry) AS on_portal,
       coalesce(m.main_cell, 'Other') AS placement_batch, coalesce(p.main_cell, 'Low') AS priority,
       coalesce(v.cm, '') AS cm, coalesce(v.sm, '') AS sm, v.main_cell AS vendor_team
FROM open_order_lines
LEFT JOIN first_mappings m ON m.sheet = 'memo' AND m.key_cell = scm_po_scm_memo
LEFT JOIN tracker_ingest p
    ON p.sheet = 'priority' AND p.is_first AND p.key_cell = coalesce(asin, '') || marketplace_header
LEFT JOIN (SELECT *, try_cast(key_cell AS BIGINT) AS vendor_number FROM mapping_rows
           WHERE sheet = 'vendors' AND regexp_full_match(key_cell, '\d{1,18}')
           QUALIFY row_number() OVER (PARTITION BY vendor_number ORDER BY row_id) = 1) v ON vendor_number = vendor_id
