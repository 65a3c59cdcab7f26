-- Delay and days overdue at each open line's stage on 2025-06-15.
WITH measured AS (
    SELECT b.document_number, b.line_id, status_code, sub_code, t.stage_id, i.line_id IS NOT NULL AS has_timeline,
           if(status_code BETWEEN 'A' AND 'D', NULL, t.delay_days - if(key_cell IS NULL, 0, buffer_days)) AS delay_days,
           (DATE '2025-06-15' - target_ts::DATE)::INT AS overdue_days
    FROM line_final_blocker b
    LEFT JOIN stage_input_extract i ON i.document_number = b.document_number AND i.line_id = b.line_id
    LEFT JOIN stage_config by_sub_code ON by_sub_code.stage_id = sub_code
    LEFT JOIN stage_timeline t ON t.document_number = b.document_number AND t.line_id = b.line_id
        AND t.stage_id = coalesce(by_sub_code.stage_id, status_code)
    LEFT JOIN last_buffers ON key_cell = status_code
), buckets(bucket, lowest, highest) AS (
    VALUES ('On-Track', -1e9, 0), ('01-03', 1, 3), ('04-08', 4, 8), ('09-15', 9, 15), ('15+', 16, 1e9)
)
SELECT document_number, line_id, status_code, sub_code, stage_id,
       delay_days, coalesce(d.bucket, if(has_timeline, 'Missing', 'NA')) AS delay_bucket,
       overdue_days, coalesce(o.bucket, if(has_timeline, 'Missing', 'NA')) AS overdue_bucket
FROM measured
LEFT JOIN buckets d ON delay_days BETWEEN d.lowest AND d.highest
LEFT JOIN buckets o ON overdue_days BETWEEN o.lowest AND o.highest
