-- Each projected stage followed back, one move at a time, to the unfinished stage that sets its date.
WITH RECURSIVE moves AS (
    SELECT document_number, line_id, stage_id AS root_stage, source
    FROM stage_dependencies
    WHERE final_ts IS NOT NULL
    QUALIFY method = 'Projected' AND row_number() OVER (
        PARTITION BY document_number, line_id, stage_id ORDER BY final_ts DESC, kind, source) = 1
), paths AS (
    SELECT document_number, line_id, stage_id, stage_id AS root_stage, [stage_id] AS chain
    FROM stage_timeline WHERE method = 'Projected' AND target_ts IS NOT NULL
    UNION ALL
    SELECT document_number, line_id, stage_id, source, list_append(chain, source)
    FROM paths JOIN moves USING (document_number, line_id, root_stage)
)
SELECT p.document_number, p.line_id, p.stage_id, root_stage, team_owner AS root_team, target_ts AS root_target_ts,
       len(chain)::INT - 1 AS hops, chain
FROM (SELECT * FROM paths ANTI JOIN moves USING (document_number, line_id, root_stage)) p
JOIN stage_config c ON c.stage_id = root_stage
JOIN stage_timeline t ON t.document_number = p.document_number AND t.line_id = p.line_id AND t.stage_id = root_stage
