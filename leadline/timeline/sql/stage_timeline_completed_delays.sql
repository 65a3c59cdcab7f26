-- The fallback dates with delays for finished stages only.
SELECT document_number, line_id, stage_id, method,
       CASE WHEN entries = 0 THEN 'no precedence' WHEN list_max(anchors) > DATE '2025-06-15' THEN 'Projected'
            ELSE 'Actual/Adjusted' END AS precedence,
       target_ts, actual_ts, final_ts, if(method = 'Projected', NULL, delay_days) AS delay_days,
       CASE WHEN method = 'Actual' THEN 'actual_from_field' WHEN method = 'Adjusted' THEN 'actual_from_precedence'
            WHEN used_fallback THEN 'fallback_based_target' WHEN target_ts IS NOT NULL THEN 'precedence_based_target'
            ELSE '_target' END AS source
FROM stage_timeline_fallback JOIN stage_rule_inputs USING (document_number, line_id, stage_id)
