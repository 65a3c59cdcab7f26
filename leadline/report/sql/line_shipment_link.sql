-- Each open line's first shipment and its batch.
SELECT document_number, o.line_id, s.shipment_number, s.status AS shipment_status, s.substatus, s.shipment_method,
       s.actual_cargo_pick_up_date AS cargo_pickup_at, s.actual_shipping_date AS shipped_at,
       s.actual_arrival_date AS arrived_at, s.actual_delivery_date AS delivered_at,
       b.incoterms AS batch_incoterms, b.booking_status AS batch_booking, b.actual_pickup_date AS batch_pickup_at,
       b.gate_in_date AS gate_in_at, b.actual_shipping_date AS batch_shipped_at, b.scr_date AS spd,
       b.cfs_cut_off AS fob_date
FROM open_order_lines o
LEFT JOIN inbound_shipment_lines s USING (line_ref)
LEFT JOIN open_batch_rollup b USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY document_number, o.line_id ORDER BY s.row_id) = 1
