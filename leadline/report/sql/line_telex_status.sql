-- Cargo release of each open line.
SELECT document_number, line_id, supplier_telex, sm_telex, ffw_telex, batch_telex
FROM (SELECT document_number, line_id, shipment_number IS NULL OR substatus = 'Delivered' AS is_done,
             if(is_done OR forwarder_status = 'Released', 'Released', coalesce(f.verdict, 'Not Released')) AS ffw_telex,
             if(ffw_telex = 'Released', 'Released', coalesce(supplier_status, 'Not Released')) AS sm_telex,
             if(sm_telex = 'Released', 'Released', coalesce(s.verdict, 'Not Released')) AS supplier_telex,
             if(ffw_telex = 'Released', 'Released', coalesce(batch_status, 'Released')) AS batch_telex
      FROM open_order_lines
      JOIN line_shipment_link USING (document_number, line_id)
      LEFT JOIN (SELECT DISTINCT shipment_number, supplier_status, forwarder_status FROM shipment_telex_rollup)
          USING (shipment_number)
      LEFT JOIN (SELECT DISTINCT batch_id, batch_status FROM shipment_telex_rollup) USING (batch_id)
      LEFT JOIN tracker_gate_statuses f ON f.sheet = 'telex_ffw' AND f.key_cell = shipment_number
      LEFT JOIN tracker_gate_statuses s ON s.sheet = 'telex_supplier' AND s.key_cell = shipment_number)
