-- Each stage's delays by month of completion.
WITH months AS (
    SELECT stage_id, date_trunc('month', actual_ts)::DATE AS month_start, count(*) AS completed,
           count(*) FILTER (delay_days > 0) AS delayed, avg(delay_days) AS mean_delay, sum(delay_days) AS total
    FROM stage_timeline WHERE delay_days IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE total,
       (SELECT sum(total) / sum(completed) FROM months e
        WHERE e.stage_id = m.stage_id AND e.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start)
           AS rolling_mean,
       (SELECT mean_delay FROM months e
        WHERE e.stage_id = m.stage_id AND e.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_mean
FROM months m
