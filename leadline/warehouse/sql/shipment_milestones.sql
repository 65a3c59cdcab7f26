-- Booking confirmation, warehouse arrival and volume of each shipment.
SELECT shipment_number,
       (SELECT min(changed_at) FROM shipment_notes n
        WHERE n.shipment_number = h.shipment_number AND field_name = 'External Document Number'
          AND old_value IS NULL AND new_value IS NOT NULL) AS booking_confirmed_at,
       (SELECT min(changed_at) FROM shipment_notes n
        WHERE n.shipment_number = h.shipment_number AND field_name = 'Status'
          AND old_value = 'inTransit' AND new_value IN ('partiallyReceived', 'received')) AS inbound_at,
       coalesce(CASE WHEN regexp_full_match(gross_volume_cbm, '\d+(\.\d+)?')
                     THEN nullif(gross_volume_cbm::DOUBLE, 0) END, net_volume_cbm) AS volume_cbm
FROM newest_headers h
