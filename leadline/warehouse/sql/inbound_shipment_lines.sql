-- Shipment lines with their header and the order line they carry.
SELECT DISTINCT l.row_id, l.shipment_number, l.po, l.item, o.line_id,
       CASE WHEN contains(join_key, '_') THEN substr(join_key, strpos(join_key, '_') + 1) END AS stated_line,
       l.po || l.item || o.line_id AS line_ref,
       quantity_expected, quantity_received, quantity_remaining_to_be_received,
       freight_forwarder, status, substatus, market_place, scm_destination_warehouse, shipment_method, date_created,
       actual_cargo_pick_up_date, actual_shipping_date, expected_arrival_date, actual_arrival_date, actual_delivery_date
FROM shipment_lines l
JOIN newest_headers USING (shipment_number)
JOIN (SELECT po_line_unique_key, first(line_id ORDER BY snapshot_datetime DESC, row_id DESC) AS line_id
      FROM po_snapshots WHERE quantity > quantity_fulfilled GROUP BY ALL) o USING (po_line_unique_key)
