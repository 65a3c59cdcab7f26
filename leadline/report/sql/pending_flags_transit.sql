-- Transit steps that are pending.
SELECT document_number, line_id, coalesce(COLUMNS('^f_'), false)
FROM (SELECT document_number, line_id, substatus IS DISTINCT FROM 'Delivered' AS under_way,
             under_way AND inb_type = 'BL' AND inb_payment = 'Not Paid' AS unpaid,
             shipment_number IS NULL AS f_23,
             shipment_status = 'To Be Shipped' AS f_24,
             inb_type = 'BL' AND inb_submission = 'Not Submitted' AS f_25,
             unpaid AND arrived_at IS NULL AS f_26,
             unpaid AS f_27,
             under_way AND shipment_method = 'Ocean'
                 AND (batch_incoterms IS NULL OR batch_incoterms NOT IN ('DDP', 'DAP'))
                 AND (arrived_at IS NULL OR ffw_telex <> 'Released') AS f_28,
             under_way AS f_29,
             shipment_status IS NULL OR shipment_status NOT IN ('Received', 'Partially Received') AS f_30,
             NOT f_30 AS f_31
      FROM line_shipment_link
      JOIN group_payment_status USING (document_number, line_id)
      JOIN line_telex_status USING (document_number, line_id))
