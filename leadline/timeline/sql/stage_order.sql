-- The stages numbered so that each comes after all that it may wait for.
WITH RECURSIVE depths(stage_id, depth) AS (
    SELECT stage_id, 0 FROM stage_config
    UNION
    SELECT c.stage_id, depth + 1
    FROM depths d JOIN stage_config c ON list_contains([entry.source FOR entry IN c.preceded_by], d.stage_id)
    WHERE depth < (SELECT count(*) FROM stage_config)
)
SELECT stage_id, row_number() OVER (ORDER BY max(depth), stage_id) AS step FROM depths GROUP BY stage_id
