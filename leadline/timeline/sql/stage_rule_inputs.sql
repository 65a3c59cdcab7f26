-- Own date, fallback, lead time, predecessors and anchors of each stage of each line.
SELECT document_number, line_id, stage_id,
       if(dates[not_before.source] + to_days(coalesce(not_before.shift_days, 0)) > dates[actual_field],
          NULL, dates[actual_field]) AS own_ts,
       dates[fallback_field] AS fallback_ts,
       coalesce(lead_days, 0) + if(adds_plt, plt, 0) AS lead_time,
       coalesce(entries, 0)::INT AS entries,
       coalesce(predecessors, []) AS predecessors, coalesce(anchors, []) AS anchors
FROM (SELECT document_number, line_id, plt, c.* FROM stage_input_extract, stage_config c)
LEFT JOIN (SELECT document_number, line_id, map_from_entries(list((field, ts))) AS dates FROM line_dates GROUP BY ALL)
    USING (document_number, line_id)
LEFT JOIN (SELECT document_number, line_id, stage_id, count(*) AS entries,
                  list(source ORDER BY entry_no) FILTER (is_stage) AS predecessors,
                  list(anchor ORDER BY entry_no) FILTER (NOT is_stage AND anchor IS NOT NULL) AS anchors
           FROM applying_entries GROUP BY ALL) USING (document_number, line_id, stage_id)
