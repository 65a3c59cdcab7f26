-- Terms and invoice state of each open line.
SELECT document_number, line_id,
       try_cast(regexp_extract(supplier_payment_terms, '(\d+)% PI', 1) AS DOUBLE) AS pi_pct,
       try_cast(regexp_extract(supplier_payment_terms, '(\d+)% CI', 1) AS DOUBLE) AS ci_pct,
       try_cast(regexp_extract(supplier_payment_terms, '(\d+)% BL', 1) AS DOUBLE) AS bl_pct,
       if(credit >= 45, credit, 0) AS bl_days,
       CASE WHEN pi_pct = 100 THEN 'PI' WHEN pi_pct + ci_pct = 100 THEN 'CI' ELSE 'BL' END AS line_type,
       if(invoice_number <> '' OR bl_days > 0, 'Submitted', 'Not Submitted') AS line_submission,
       if(invoice_status = 'Bill:Paid In Full' OR bl_days > 0, 'Paid', 'Not Paid') AS line_payment,
       coalesce(verdict, if(line_payment = 'Paid', 'Pay', 'Not In Payment Sheet')) AS line_approval
FROM (SELECT *, try_cast(regexp_extract(supplier_payment_terms, 'BL (\d+)', 1) AS BIGINT) AS credit
      FROM open_order_lines)
LEFT JOIN tracker_gate_statuses ON sheet = 'payrun' AND 'Bill #' || key_cell = invoice_number
