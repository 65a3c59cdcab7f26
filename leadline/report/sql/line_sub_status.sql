-- The sub status of every open line on 2025-06-15.
SELECT document_number, line_id, status_code, status_code || CASE status_code
    WHEN '01' THEN if(final_status = 'Pending Supervisor Approval', 'a', 'b')
    WHEN '02' THEN CASE WHEN document_number NOT IN (SELECT po_number FROM first_portal_entry) THEN 'a'
                        WHEN supplier_confirmation_status = 'Pending Confirmation' THEN 'b'
                        WHEN supplier_confirmation_status = 'Rejected' THEN 'c' END
    WHEN '04' THEN portal_status[3]
    WHEN '05' THEN CASE payrun_status WHEN 'Pay' THEN 'a' WHEN 'On Hold' THEN 'b' WHEN 'Reject' THEN 'c' ELSE 'd' END
    WHEN '06' THEN packaging_code[3]
    WHEN '07' THEN if(label_pending = 'Missing', 'a', 'b')
    WHEN '09' THEN CASE prd_decision WHEN 'No Delay' THEN '' WHEN 'SM Action Pending' THEN 'a' ELSE 'b' END
    WHEN '10' THEN if(prd_reconfirmation = 'Yes', 'b', 'a')
    WHEN '11' THEN if(batch_compliance <> 'Approved', 'a', if(hs_status = 'HS Code Missing', 'b', 'c'))
    WHEN '13' THEN if(wh_type = 'AMZ', 'a', 'b')
    WHEN '14' THEN coalesce(signoff[3], 'a')
    WHEN '16' THEN 'abcd'[list_position(['Pay', 'On Hold', 'Reject', 'Not In Payment Sheet'], batch_approval)]
    WHEN '17' THEN if(qc_state = 'Not Scheduled', 'a', 'b')
    WHEN '19' THEN CASE WHEN spd IS NOT NULL THEN 'c' WHEN form_status = 'Not Sent' THEN 'a'
                        WHEN l2_spd IN ('Not in SPD Sheet', 'No SPD Blocker Mentioned') THEN 'b' ELSE 'd' END
    WHEN '20' THEN if(batch_qc_pending, 'a', if(batch_incoterms = 'FOB' AND fob_date IS NULL, 'b', 'c'))
    WHEN '21' THEN CASE WHEN batch_incoterms IN ('DDP', 'DAP') OR fob_date < DATE '2025-06-15' THEN 'a'
                        WHEN fob_date < DATE '2025-06-17' THEN 'b' ELSE 'c' END
    WHEN '22' THEN if(batch_pickup_at IS NOT NULL, 'a', 'c')
    WHEN '23' THEN if(gate_in_at IS NULL, 'a', 'b')
    WHEN '24' THEN if(shipping_status = 'Not Shipped', 'a', 'b')
    WHEN '25' THEN if(shipped_at > DATE '2025-06-10', 'a', 'b')
    WHEN '26' THEN 'abcd'[list_position(['Pay', 'On Hold', 'Reject', 'Not In Payment Sheet'], inb_approval)]
    WHEN '27' THEN 'abcd'[list_position(['Pay', 'On Hold', 'Reject', 'Not In Payment Sheet'], inb_approval)]
    WHEN '28' THEN coalesce(substr(if(arrived_at IS NULL, 'abc', 'def'),
                                   list_position([supplier_telex, sm_telex, ffw_telex], 'Not Released'), 1), 'g')
    WHEN '29' THEN if(batch_incoterms = 'DDP', 'c', if(wh_type = 'AMZ', 'a', 'b'))
    WHEN '30' THEN if(wh_type = 'AMZ', 'a', 'b')
    WHEN '31' THEN if(wh_type = 'AMZ', 'a', 'b')
    ELSE '' END AS sub_code
FROM open_order_lines
JOIN line_current_status USING (document_number, line_id)
JOIN line_prepayment_status USING (document_number, line_id)
JOIN line_label_status USING (document_number, line_id)
JOIN ready_date_decision USING (document_number, line_id)
JOIN line_compliance_status USING (document_number, line_id)
JOIN group_payment_status USING (document_number, line_id)
JOIN batch_quality_status USING (document_number, line_id)
JOIN line_shipment_link USING (document_number, line_id)
JOIN line_logistics_status USING (document_number, line_id)
JOIN line_blocker_notes USING (document_number, line_id)
JOIN line_telex_status USING (document_number, line_id)
LEFT JOIN batch_signoff_status USING (batch_id)
