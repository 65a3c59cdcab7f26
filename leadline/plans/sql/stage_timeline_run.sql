-- Each line's timeline summed up.
SELECT document_number, line_id, line_ref, count(*) AS total_stages, count(final_ts) AS calculated_stages,
       count(*) FILTER (method = 'Projected') AS projected, count(*) FILTER (method = 'Actual') AS actual,
       count(*) FILTER (method = 'Adjusted') AS adjusted, count(delay_days) AS stages_with_delay,
       coalesce(sum(delay_days), 0)::BIGINT AS total_delay_days,
       round_even(100 * total_delay_days / nullif(stages_with_delay, 0), 0) / 100 AS average_delay_days,
       round_even(10000 * calculated_stages / total_stages, 0) / 100 AS completion_rate
FROM stage_timeline JOIN stage_input_extract USING (document_number, line_id)
GROUP BY document_number, line_id, line_ref
