-- The deposit of each open line's order.
SELECT document_number, line_id,
       coalesce(if(paid.row_id IS NOT NULL, paid.main_cell, bill.status), 'Not Submitted') AS ledger_status,
       coalesce(upload.portal_status, '03. PI Upload Pending') AS portal_status,
       coalesce(trim(run.verdict, ' '), 'Not In Payment Sheet') AS payrun_status
FROM open_order_lines
LEFT JOIN tracker_ingest paid ON paid.sheet = 'paid_orders' AND paid.is_first AND paid.key_cell = document_number
LEFT JOIN (SELECT po_number, first(status ORDER BY status_rank, status NULLS LAST) AS status
           FROM prepayment_bill_status GROUP BY ALL) bill ON bill.po_number = document_number
LEFT JOIN (SELECT po_number, last(portal_status ORDER BY approximate_ts, sequence_number) AS portal_status
           FROM latest_invoice_uploads GROUP BY ALL) upload ON upload.po_number = document_number
LEFT JOIN (SELECT side_cell, first(main_cell ORDER BY row_id) AS verdict
           FROM tracker_ingest WHERE sheet = 'payrun' GROUP BY ALL) run ON run.side_cell = document_number
