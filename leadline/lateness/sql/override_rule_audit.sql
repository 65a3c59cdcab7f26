-- Each rule of the overrides sheet with the lines on which it fires, or the reason why it never can.
WITH kinds AS (
    SELECT json_merge_patch((SELECT to_json(i) FROM (SELECT typeof(COLUMNS(*)) FROM stage_input_extract LIMIT 1) i),
                            (SELECT to_json(r) FROM (SELECT typeof(COLUMNS(*)) FROM delivery_report LIMIT 1) r)) AS by_column
), tests AS (
    SELECT row_id, op, val, json_extract_string(by_column, '/' || col) AS kind
    FROM (SELECT row_id, unnest(conditions, recursive := true) FROM mapping_rows WHERE sheet = 'overrides'), kinds
), slips AS (
    SELECT row_id, bool_or(kind IS NULL) AS has_unknown_column,
           bool_or(CASE WHEN coalesce(lower(val), 'nan') = 'nan' THEN op IN ('==', '!=')
                        WHEN kind = 'VARCHAR' OR regexp_matches(kind, 'INT|DOUBLE|DECIMAL') AND isfinite(try_cast(val AS DOUBLE))
                        THEN op IN ('==', '!=', '<', '<=', '>', '>=') END IS NOT TRUE) AS is_unreadable
    FROM tests GROUP BY row_id
), effects AS (
    SELECT row_id, count(*) AS matched, count(*) FILTER (overdue_days > 0) AS overdue,
           max(overdue_days) FILTER (overdue_days > 0)::BIGINT AS most_overdue_days
    FROM override_matches JOIN line_delay_days USING (document_number, line_id) GROUP BY row_id
)
SELECT row_id AS place, key_cell AS status_code, 'override_text' AS target, main_cell AS text,
       CASE WHEN coalesce(key_cell, '') = '' OR coalesce(main_cell, '') = '' THEN 'skipped'
            WHEN NOT regexp_full_match(key_cell, '[A-D]|0[1-9]|[12][0-9]|3[01]') THEN 'unknown_status'
            WHEN has_unknown_column THEN 'unknown_column'
            WHEN is_unreadable THEN 'unreadable_condition'
            WHEN matched IS NULL THEN 'idle' ELSE 'applies' END AS verdict,
       coalesce(matched, 0) AS matched_lines, coalesce(overdue, 0) AS overdue_lines, most_overdue_days
FROM mapping_rows LEFT JOIN slips USING (row_id) LEFT JOIN effects USING (row_id) WHERE sheet = 'overrides'
