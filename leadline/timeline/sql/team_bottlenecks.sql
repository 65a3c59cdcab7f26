-- Each team's stages ranked by days late.
SELECT *, (row_number() OVER (PARTITION BY team_owner ORDER BY late_days DESC, stage_id))::INT AS team_rank,
       late_days / nullif(sum(late_days) OVER (PARTITION BY team_owner), 0) AS team_share
FROM (SELECT stage_id, team_owner, count(delay_days) AS measured, count(*) FILTER (delay_days > 0) AS delayed,
             coalesce(sum(delay_days) FILTER (delay_days > 0), 0)::BIGINT AS late_days, avg(delay_days) AS mean_delay,
             count(*) FILTER (method = 'Projected' AND status = 'Active') AS waiting,
             count(*) FILTER (method = 'Projected' AND status = 'Active' AND target_ts < DATE '2025-06-15') AS overdue
      FROM stage_config LEFT JOIN stage_timeline USING (stage_id)
      GROUP BY ALL)
