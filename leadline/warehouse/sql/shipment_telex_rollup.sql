-- Cargo release of each batch on each shipment.
SELECT *, if(supplier_date IS NOT NULL, 'Released', 'Not Released') AS batch_status,
       if(bool_and(supplier_date IS NOT NULL) OVER (PARTITION BY shipment_number), 'Released', 'Not Released')
           AS supplier_status,
       if(forwarder_date IS NOT NULL, 'Released', 'Not Released') AS forwarder_status
FROM (SELECT shipment_number, batch_id,
             (SELECT max(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'))::DATE FROM portal_log
              WHERE log_name = 'packing_list' AND telex_status = 'uploaded'
                AND regexp_full_match(created_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND split_part(shipment_batch_id_pl_id, '#', 1) = cargo.batch_id) AS supplier_date,
             (SELECT max(try_strptime(telex_release_date, '%d.%m.%Y'))::DATE FROM shipment_headers h
              WHERE regexp_full_match(telex_release_date, '\d\d\.\d\d\.\d{4}')
                AND h.shipment_number = cargo.shipment_number) AS forwarder_date
      FROM (SELECT DISTINCT shipment_number, nullif(batch_id, '') AS batch_id
            FROM shipment_lines LEFT JOIN newest_by_line_key USING (po_line_unique_key)
            WHERE shipment_number IN (SELECT shipment_number FROM newest_headers)) cargo)
