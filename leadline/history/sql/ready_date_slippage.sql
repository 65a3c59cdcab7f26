-- The moves of each line's promised ready date.
SELECT document_number, line_id, count(shift) AS moves, count(*) FILTER (shift > 0) AS pushes,
       arg_min(prd::DATE, snapshot_datetime) AS first_date, arg_max(prd::DATE, snapshot_datetime) AS last_date,
       (last_date - first_date)::INT AS net_days, max(shift)::INT AS largest_move
FROM (SELECT *, nullif(prd::DATE - lag(prd::DATE) OVER (
                    PARTITION BY document_number, line_id ORDER BY snapshot_datetime), 0) AS shift
      FROM points_in_time WHERE prd IS NOT NULL)
GROUP BY document_number, line_id
HAVING moves > 0
