-- Pickup, booking, shipping and booking form of each open line.
SELECT document_number, line_id,
       if(batch_pickup_at < DATE '2025-06-15' OR (batch_pickup_at IS NULL AND (is_moving OR
              coalesce(gate_in_at, batch_shipped_at, cargo_pickup_at, shipped_at, arrived_at, delivered_at) NOTNULL)),
          'Picked', 'Not Picked') AS pickup_status,
       if(pickup_status = 'Picked', 'Booked', coalesce(batch_booking, 'Not Booked')) AS booking_status,
       if(shipment_number IS NOT NULL
              AND (is_moving OR coalesce(batch_shipped_at, shipped_at, arrived_at, delivered_at) IS NOT NULL),
          'Shipped', 'Not Shipped') AS shipping_status,
       if(batch_id <> '' AND (batch_incoterms IN ('DDP', 'DAP') OR shipment_method IN ('Truck', 'Air')
              OR (form.key_cell IS NOT NULL AND form.verdict IS DISTINCT FROM 'Not Sent')),
          'Sent', 'Not Sent') AS form_status
FROM open_order_lines
JOIN (SELECT *, shipment_status IN ('In Transit', 'Received', 'Partially Received') AS is_moving
      FROM line_shipment_link) USING (document_number, line_id)
LEFT JOIN tracker_gate_statuses form ON form.sheet = 'booking_form' AND form.key_cell = batch_id
