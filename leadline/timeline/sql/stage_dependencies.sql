-- What each stage of each line waited for.
SELECT e.document_number, e.line_id, e.stage_id, entry_no, e.source, if(is_stage, 'actual', 'virtual') AS kind,
       c.stage_name AS source_name, t.method, t.target_ts, t.actual_ts, if(is_stage, t.final_ts, anchor) AS final_ts
FROM applying_entries e
LEFT JOIN stage_config c ON c.stage_id = e.source
LEFT JOIN stage_timeline t ON t.document_number = e.document_number AND t.line_id = e.line_id AND t.stage_id = e.source
WHERE is_stage OR anchor IS NOT NULL
