-- Pickup steps that are pending on 2025-06-15.
SELECT document_number, line_id, coalesce(pickup_status <> 'Picked' AND COLUMNS('^f_'), false)
FROM (SELECT document_number, line_id, pickup_status,
             batch_type <> 'BL' AND batch_submission = 'Not Submitted' AS f_15,
             batch_type <> 'BL' AND batch_payment = 'Not Paid' AS f_16,
             batch_qc_pending AND (max_qc_date IS NULL OR max_qc_date > DATE '2025-06-14') AS f_17,
             (batch_incoterms IS NULL OR batch_incoterms NOT IN ('DAP', 'DDP'))
                 AND booking_status = 'Not Booked' AS f_18,
             spd IS NULL OR spd > DATE '2025-06-22' AS f_19,
             batch_qc_pending OR (batch_incoterms = 'FOB' AND fob_date IS NULL)
                 OR (batch_incoterms IS DISTINCT FROM 'FOB' AND (spd IS NULL OR spd > DATE '2025-06-15')) AS f_20,
             batch_incoterms IN ('FOB', 'DAP', 'DDP') AS f_21,
             true AS f_22
      FROM line_logistics_status
      JOIN line_shipment_link USING (document_number, line_id)
      JOIN group_payment_status USING (document_number, line_id)
      JOIN batch_quality_status USING (document_number, line_id))
