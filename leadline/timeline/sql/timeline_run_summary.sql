-- The totals of the timeline.
SELECT (SELECT count(*) FROM stage_input_extract) AS line_count, count(delay_days) AS stages_with_delay,
       coalesce(sum(delay_days), 0)::BIGINT AS total_delay_days,
       count(*) FILTER (method = 'Projected') AS projected, count(*) FILTER (method = 'Actual') AS actual,
       count(*) FILTER (method = 'Adjusted') AS adjusted
FROM stage_timeline
