-- The bills of each order line.
SELECT po_line_unique_key, count(*) AS bill_rows,
       string_agg(bill_number, ', ' ORDER BY row_id) AS bill_numbers,
       string_agg(status, ', ' ORDER BY row_id) AS statuses,
       sum(amount_eur) AS amount_eur, sum(quantity)::BIGINT AS quantity
FROM (SELECT DISTINCT * FROM vendor_bills)
WHERE feed = 'invoice_line' AND po_line_unique_key IS NOT NULL
GROUP BY po_line_unique_key
