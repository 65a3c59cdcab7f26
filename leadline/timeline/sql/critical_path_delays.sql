-- Lines that are late on the critical path on 2025-06-15.
SELECT document_number, line_id, count(delay_days) AS delayed_stages, count(*) - count(delay_days) AS overdue_stages,
       sum(lost)::BIGINT AS total_days, first(stage_id ORDER BY lost DESC, stage_id) AS worst_stage,
       max(lost) AS worst_days, first(team_owner ORDER BY lost DESC, stage_id) AS worst_team
FROM (SELECT *, coalesce(delay_days, day(TIMESTAMP '2025-06-15' - target_ts))::INT AS lost
      FROM stage_timeline JOIN stage_config USING (stage_id)
      WHERE critical_path
        AND (delay_days > 0 OR (method = 'Projected' AND status = 'Active' AND target_ts <= DATE '2025-06-14')))
GROUP BY document_number, line_id
