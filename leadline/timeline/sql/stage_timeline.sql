-- The current rules on 2025-06-15: one stage per step, with the stages done so far carried along.
WITH RECURSIVE walk AS (
    SELECT document_number, line_id, 0::BIGINT AS step, NULL::TIMESTAMP AS target_ts, NULL::TIMESTAMP AS actual_ts,
           false AS is_held_up, []::STRUCT(id VARCHAR, actual TIMESTAMP, final TIMESTAMP)[] AS done
    FROM stage_input_extract
    UNION ALL
    SELECT document_number, line_id, step,
           list_max([p.final FOR p IN earlier] || anchors) + to_days(lead_time) AS target,
           if(own_ts IS NULL, NULL, list_max([p.actual FOR p IN earlier] || [own_ts])) AS actual,
           len([p FOR p IN earlier IF p.actual IS NULL]) > 0,
           list_append(done, {id: stage_id, actual: actual, final: coalesce(actual, target)})
    FROM (SELECT i.*, done, [p FOR p IN done IF list_contains(predecessors, p.id)] AS earlier
          FROM walk w JOIN ordered_rule_inputs i
              ON i.document_number = w.document_number AND i.line_id = w.line_id AND i.step = w.step + 1)
)
SELECT document_number, line_id, stage_id,
       if(own_ts IS NULL, 'Projected', if(actual_ts > own_ts, 'Adjusted', 'Actual')) AS method,
       CASE WHEN actual_ts - target_ts IS NOT NULL THEN 'Historic'
            WHEN coalesce(actual_field, '') = '' AND target_ts < DATE '2025-06-15' THEN 'Historic_Virtual'
            WHEN is_held_up THEN 'Future'
            WHEN len(predecessors) + len(anchors) > 0 THEN 'Active'
            ELSE 'Result_None_None' END AS status,
       target_ts, actual_ts, coalesce(actual_ts, target_ts) AS final_ts,
       floor((epoch_us(actual_ts) - epoch_us(target_ts)) / 86400e6)::INT AS delay_days,
       CASE method WHEN 'Actual' THEN 'actual_from_field' WHEN 'Adjusted' THEN 'actual_from_precedence'
            ELSE if(target_ts IS NULL, 'no_precedence_target', 'precedence_based_target') END AS source
FROM walk JOIN ordered_rule_inputs USING (document_number, line_id, step) JOIN stage_config USING (stage_id)
