-- The booking of each batch that has an open line.
SELECT *, CASE WHEN vp_booking_status = 'Cancelled' THEN 'Not Booked'
               WHEN vp_booking_status <> '' OR freight_forwarder <> '' THEN 'Booked'
               ELSE 'Not Booked' END AS booking_status
FROM (SELECT batch_id, max(COLUMNS(* EXCLUDE (row_id, batch_id))) FROM batch_lines GROUP BY batch_id)
WHERE batch_id <> '' AND batch_id IN (
    SELECT batch_id FROM po_snapshots
    QUALIFY rank() OVER (PARTITION BY batch_id, line_id ORDER BY snapshot_datetime::DATE DESC) = 1
        AND final_status NOT IN ('Closed', 'Legacy Closed', 'Fully Billed'))
