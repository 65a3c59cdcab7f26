-- The order book rebuilt for every Monday.
WITH in_force AS (
    SELECT monday::DATE AS week_start, document_number, line_id, row_id, is_open, marketplace_header, pending_units,
           pending_value
    FROM line_snapshots
    JOIN generate_series(TIMESTAMP '2024-05-13', TIMESTAMP '2025-06-09', INTERVAL 7 DAY) weeks(monday)
        ON snapshot_datetime < monday
    QUALIFY rank() OVER (PARTITION BY monday, document_number, line_id ORDER BY snapshot_datetime DESC) = 1
)
SELECT week_start, marketplace_header, count(*) AS open_lines, sum(pending_units)::BIGINT AS pending_units,
       coalesce(sum(pending_value), 0) AS pending_value
FROM (SELECT * FROM in_force WHERE is_open
      QUALIFY row_number() OVER (PARTITION BY week_start, document_number, line_id ORDER BY row_id DESC) = 1)
GROUP BY week_start, marketplace_header
