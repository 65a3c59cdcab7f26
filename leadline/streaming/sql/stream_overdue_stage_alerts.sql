-- Overdue critical stages on 2025-06-15, once all milestone rows have arrived.
SELECT document_number, line_id, stage_id, team_owner, target_ts,
       day(TIMESTAMP '2025-06-15' - target_ts)::INT AS overdue_days
FROM stage_timeline JOIN stage_config USING (stage_id)
WHERE critical_path AND method = 'Projected' AND status = 'Active' AND target_ts < DATE '2025-06-15'
