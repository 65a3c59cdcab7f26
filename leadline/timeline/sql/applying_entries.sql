-- Per line, the entries of each stage's preceded_by list that apply to it.
SELECT l.document_number, l.line_id, e.stage_id, e.entry_no::INT AS entry_no, e.source,
       e.source IN (SELECT stage_id FROM stage_config) AS is_stage,
       d.ts + to_days(coalesce(e.shift_days, 0)) AS anchor
FROM stage_input_extract l
JOIN (SELECT stage_id, generate_subscripts(preceded_by, 1) AS entry_no, unnest(preceded_by, recursive := true)
      FROM stage_config) e
    ON e.source IS NOT NULL AND (e.only_if IS NULL OR e.only_if IN (
        if(pi_applicable = 1, 'pi', 'no_pi'), if(ci_applicable = 1, 'ci', 'no_ci'), if(inco = 'FOB', 'fob', 'no_fob')))
LEFT JOIN line_dates d ON d.document_number = l.document_number AND d.line_id = l.line_id AND d.field = e.source
