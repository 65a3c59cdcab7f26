-- Holds and ordering steps that are pending.
SELECT document_number, line_id, coalesce(pickup_status <> 'Picked' AND COLUMNS('^f_'), false)
FROM (SELECT document_number, line_id, pickup_status,
             considered_for_anti_po = 'Yes' AS f_a,
             compliance_status IN ('Blocked', 'Missing') AS f_b,
             production_status = 'Shipped' AS f_c,
             md_blocker <> 'No Blocker' AS f_d,
             final_status IN ('Pending Supervisor Approval', 'Rejected By Supervisor') AS f_01,
             supplier_confirmation_status IS DISTINCT FROM 'Confirmed' AS f_02,
             pi_pct IS DISTINCT FROM 0 AND ledger_status = 'Not Submitted' AND portal_status[:2] <> '05' AS unapproved,
             unapproved AND portal_status[:2] = '03' AS f_03,
             unapproved AS f_04,
             unapproved OR (pi_pct IS DISTINCT FROM 0 AND ledger_status <> 'Paid In Full'
                            AND (pi_pct IS DISTINCT FROM 100 OR line_payment <> 'Paid')) AS f_05
      FROM open_order_lines
      JOIN line_logistics_status USING (document_number, line_id)
      JOIN line_compliance_status USING (document_number, line_id)
      JOIN line_prepayment_status USING (document_number, line_id)
      JOIN line_payment_status USING (document_number, line_id))
