-- The priced lines of each batch, with customs code, cartons, weights and volume.
SELECT document_number, line_id, p.batch_id, line_no, p.item, printed_name,
       if(hs_status = 'Available', hs_code, NULL) AS hs_code, p.quantity, currency, item_rate,
       p.quantity * item_rate AS amount, ceil(p.quantity / units_per_carton)::BIGINT AS cartons,
       cartons * c.net_kg AS net_kg, cartons * c.gross_kg AS gross_kg, cartons * c.volume_cbm AS volume_cbm
FROM packing_list_lines p
JOIN open_order_lines USING (document_number, line_id)
LEFT JOIN (SELECT * FROM hs_code_status QUALIFY row_number() OVER (PARTITION BY item, market ORDER BY row_id) = 1) h
    ON h.item = trim(p.item, ' ') AND market = marketplace_header
LEFT JOIN (SELECT * FROM item_cartons WHERE units_per_carton > 0
           QUALIFY row_number() OVER (PARTITION BY trim(item, ' '), vendor_code ORDER BY row_id) = 1) c
    ON trim(c.item, ' ') = trim(p.item, ' ') AND vendor_code = vendor_id::VARCHAR
