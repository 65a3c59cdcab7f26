-- The oldest rules, without the explanation, whose wording is free.
WITH RECURSIVE walk AS (
    SELECT document_number, line_id, 0::BIGINT AS step, NULL::TIMESTAMP AS precedence_ts, NULL::TIMESTAMP AS final_ts,
           []::STRUCT(id VARCHAR, final TIMESTAMP)[] AS done
    FROM stage_input_extract
    UNION ALL
    SELECT document_number, line_id, step, earlier,
           if(own_ts IS NULL, earlier + to_days(lead_time), greatest(own_ts, earlier)) AS ended,
           list_append(done, {id: stage_id, final: ended})
    FROM (SELECT i.*, done, list_max([p.final FOR p IN done IF list_contains(predecessors, p.id)]) AS earlier
          FROM walk w JOIN ordered_rule_inputs i
              ON i.document_number = w.document_number AND i.line_id = w.line_id AND i.step = w.step + 1)
)
SELECT document_number, line_id, stage_id,
       CASE WHEN own_ts >= precedence_ts THEN 'actual_over_precedence'
            WHEN own_ts < precedence_ts THEN 'precedence_over_actual'
            WHEN own_ts IS NOT NULL THEN 'actual_only' WHEN precedence_ts IS NOT NULL THEN 'precedence_only'
            WHEN fallback_ts IS NULL THEN 'failed' END AS method,
       if(method IS NULL, 'fallback', nullif(split_part(method, '_', 1), 'failed')) AS choice,
       own_ts, precedence_ts, coalesce(precedence_ts + to_days(lead_time), fallback_ts) AS target_ts, final_ts
FROM walk JOIN ordered_rule_inputs USING (document_number, line_id, step)
