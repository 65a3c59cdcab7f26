-- Departure and receipt of each shipment once all notes have arrived.
SELECT shipment_number, departed_at, received_at, day(received_at - departed_at)::INT AS transit_days,
       freight_forwarder, shipment_method
FROM (SELECT *, (SELECT min(changed_at) FROM shipment_notes n
                 WHERE n.shipment_number = d.shipment_number AND field_name = 'Status' AND old_value = 'inTransit'
                   AND new_value IN ('received', 'partiallyReceived') AND changed_at >= departed_at) AS received_at
      FROM (SELECT shipment_number, min(changed_at) AS departed_at FROM shipment_notes
            WHERE field_name = 'Status' AND new_value = 'inTransit' AND changed_at IS NOT NULL AND shipment_number <> ''
            GROUP BY shipment_number) d)
LEFT JOIN newest_headers USING (shipment_number)
