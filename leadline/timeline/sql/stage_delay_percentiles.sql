-- Median and tail delays per stage, overall and per incoterm.
SELECT stage_id, inco, measured, delays[(50 * measured + 99) // 100] AS p50,
       delays[(90 * measured + 99) // 100] AS p90, delays[(99 * measured + 99) // 100] AS p99
FROM (SELECT stage_id, inco, count(*) AS measured, list_sort(list(delay_days)) AS delays
      FROM stage_timeline JOIN stage_input_extract USING (document_number, line_id)
      WHERE delay_days IS NOT NULL
      GROUP BY GROUPING SETS ((stage_id, inco), (stage_id)))
