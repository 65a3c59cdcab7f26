-- The order books of 2025-06-14 and 2025-06-15 compared.
WITH books AS (
    SELECT * FROM (SELECT * FROM line_snapshots
                   JOIN (VALUES (DATE '2025-06-14'), (DATE '2025-06-15')) runs(run_date) ON snapshot_datetime < run_date
                   QUALIFY rank() OVER (
                       PARTITION BY run_date, document_number, line_id ORDER BY snapshot_datetime DESC) = 1)
    WHERE is_open
    QUALIFY row_number() OVER (PARTITION BY run_date, document_number, line_id ORDER BY row_id DESC) = 1
)
SELECT document_number, line_id,
       CASE WHEN a.run_date IS NULL THEN 'opened' WHEN b.run_date IS NULL THEN 'closed'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', list_where(
           ['batch_id', 'final_status', 'prd', 'production_status', 'quantity', 'quantity_fulfilled'],
           [a.batch_id IS DISTINCT FROM b.batch_id, a.final_status IS DISTINCT FROM b.final_status,
            a.prd IS DISTINCT FROM b.prd, a.production_status IS DISTINCT FROM b.production_status,
            a.quantity IS DISTINCT FROM b.quantity, a.quantity_fulfilled IS DISTINCT FROM b.quantity_fulfilled]
       ), []) AS changed_columns,
       a.pending_units AS old_units, b.pending_units AS new_units
FROM (SELECT * FROM books WHERE run_date = DATE '2025-06-14') a
FULL JOIN (SELECT * FROM books WHERE run_date = DATE '2025-06-15') b USING (document_number, line_id)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
