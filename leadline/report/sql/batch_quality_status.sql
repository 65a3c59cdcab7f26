-- Inspection state of each open line and its batch.
SELECT document_number, line_id, qc_stage, qc_stage NOT IN (3, 6) AS qc_pending,
       if(batch_id <> '', bool_or(qc_stage NOT IN (3, 6)) OVER batch, true) AS batch_qc_pending,
       if(batch_id <> '', max(quality_control_date) OVER batch, NULL) AS max_qc_date,
       if(batch_id <> '', if(max_qc_date IS NULL, 'Not Scheduled', 'Scheduled'), 'No Batch') AS qc_state
FROM (SELECT *, if(quality_control_status[1] BETWEEN '0' AND '9', quality_control_status[1], '1')::INT AS qc_stage
      FROM open_order_lines)
WINDOW batch AS (PARTITION BY batch_id)
