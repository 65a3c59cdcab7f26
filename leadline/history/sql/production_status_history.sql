-- Runs of one production status: within a run, the two row numbers keep their distance.
SELECT document_number, line_id, (row_number() OVER line)::INT AS run_no, production_status, valid_from,
       lead(valid_from) OVER line AS valid_to, snapshots
FROM (SELECT document_number, line_id, production_status, run, min(snapshot_datetime) AS valid_from,
             count(*) AS snapshots
      FROM (SELECT *, row_number() OVER (PARTITION BY document_number, line_id ORDER BY snapshot_datetime)
                      - row_number() OVER (PARTITION BY document_number, line_id, production_status
                                           ORDER BY snapshot_datetime) AS run
            FROM points_in_time)
      GROUP BY ALL)
WINDOW line AS (PARTITION BY document_number, line_id ORDER BY valid_from)
