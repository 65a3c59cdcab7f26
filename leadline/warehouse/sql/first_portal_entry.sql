-- Each order's earliest portal event.
SELECT po_number, sequence_number, approximate_ts, snapshot_date, status
FROM portal_log
WHERE log_name = 'order' AND po_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY po_number ORDER BY approximate_ts, sequence_number) = 1
