-- The newest snapshot of every line, and when it was first seen.
SELECT document_number, line_id, row_id, snapshot_datetime,
       min(snapshot_datetime) OVER (PARTITION BY document_number, line_id) AS first_seen,
       final_status, production_status, quantity, quantity_fulfilled, prd, batch_id
FROM line_snapshots
QUALIFY row_number() OVER (PARTITION BY document_number, line_id ORDER BY snapshot_datetime DESC, row_id DESC) = 1
