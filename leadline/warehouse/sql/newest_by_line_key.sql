-- The newest snapshot of each unique line key.
SELECT * FROM po_snapshots
WHERE po_line_unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY po_line_unique_key ORDER BY snapshot_datetime DESC, row_id DESC) = 1
