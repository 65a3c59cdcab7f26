-- One snapshot per line and time.
SELECT * FROM line_snapshots
QUALIFY row_number() OVER (PARTITION BY document_number, line_id, snapshot_datetime ORDER BY row_id DESC) = 1
