-- Every deadline that an end stage passes back along some chain; the earliest one counts.
WITH RECURSIVE projected AS (
    SELECT document_number, line_id, stage_id, target_ts, lead_time, predecessors
    FROM stage_timeline JOIN stage_rule_inputs USING (document_number, line_id, stage_id)
    WHERE method = 'Projected' AND target_ts IS NOT NULL
), links AS (
    SELECT * FROM (SELECT document_number, line_id, unnest(predecessors) AS stage_id, stage_id AS successor, lead_time
                   FROM projected)
    SEMI JOIN projected USING (document_number, line_id, stage_id)
), deadlines AS (
    SELECT document_number, line_id, stage_id, target_ts AS deadline
    FROM projected ANTI JOIN links USING (document_number, line_id, stage_id)
    UNION
    SELECT l.document_number, l.line_id, l.stage_id, deadline - to_days(lead_time)
    FROM deadlines d
    JOIN links l ON l.document_number = d.document_number AND l.line_id = d.line_id AND l.successor = d.stage_id
)
SELECT document_number, line_id, stage_id, target_ts, min(deadline) AS latest_ts,
       floor((epoch_us(latest_ts) - epoch_us(target_ts)) / 86400e6)::INT AS slack_days,
       latest_ts = target_ts AS is_tight
FROM projected JOIN deadlines USING (document_number, line_id, stage_id)
GROUP BY document_number, line_id, stage_id, target_ts
