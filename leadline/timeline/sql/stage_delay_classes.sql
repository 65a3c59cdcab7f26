-- The delay class of each stage with a target, on 2025-06-15.
SELECT document_number, line_id, stage_id,
       if(actual_ts IS NULL, if(target_ts < DATE '2025-06-15', 'pending_overdue', 'pending'),
          CASE sign(delay_days) WHEN 1 THEN 'delayed' WHEN -1 THEN 'early' ELSE 'on_time' END) AS delay_class,
       CASE WHEN status = 'Future' AND coalesce(keep_future, 0) <> 1 THEN NULL
            WHEN delay_class = 'pending_overdue' THEN day(TIMESTAMP '2025-06-15' - target_ts)::INT
            ELSE delay_days END AS shown_days
FROM stage_timeline LEFT JOIN last_buffers ON key_cell = stage_id
WHERE target_ts IS NOT NULL
