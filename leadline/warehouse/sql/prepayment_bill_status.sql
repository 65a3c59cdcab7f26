-- The newest status of each deposit bill on an open order.
SELECT DISTINCT bill_number, right(s_c_po, 8) AS po_number, status, snapshot_date,
       CASE lower(trim(status, ' ')) WHEN 'paid in full' THEN 1 WHEN 'pending approval' THEN 2 WHEN 'open' THEN 3
            ELSE 4 END AS status_rank
FROM (SELECT * FROM vendor_bills
      WHERE feed = 'prepayment' AND bill_number NOT LIKE '%cancelled%'
      QUALIFY rank() OVER (PARTITION BY bill_number ORDER BY snapshot_date DESC) = 1)
WHERE right(s_c_po, 8) IN (
    SELECT document_number FROM po_snapshots
    QUALIFY rank() OVER (PARTITION BY document_number ORDER BY snapshot_datetime::DATE DESC) = 1
        AND final_status NOT IN ('Closed', 'Legacy Closed', 'Fully Billed'))
