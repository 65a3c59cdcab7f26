-- Each open line with the override rules that fire on it. Lines are turned into JSON so that rules can name any column.
WITH dated_columns AS (
    SELECT list(DISTINCT field) || ['date_created', 'first_prd', 'prd', 'planned_prd', 'confirmed_crd',
                                    'quality_control_date', 'fob_date', 'estimated_delivery'] AS names
    FROM line_dates
), rules AS (
    SELECT row_id, key_cell AS status_code, main_cell AS text, conditions
    FROM mapping_rows WHERE sheet = 'overrides' AND main_cell <> ''
), cells AS (
    SELECT r.document_number, r.line_id, row_id, col, op, val,
           coalesce(json_extract(r.whole, '/' || col), json_extract(i.whole, '/' || col),
                    if(json_exists(layout, '/' || col), 'null'::JSON, NULL)) AS cell
    FROM (SELECT document_number, line_id, status_code, to_json(r) AS whole,
                 (SELECT any_value(to_json(i)) FROM stage_input_extract i) AS layout
          FROM delivery_report r) r
    JOIN (SELECT row_id, status_code, unnest(conditions, recursive := true) FROM rules) USING (status_code)
    LEFT JOIN (SELECT document_number, line_id, to_json(i) AS whole FROM stage_input_extract i) i
        ON i.document_number = r.document_number AND i.line_id = r.line_id
), failed AS (
    SELECT document_number, line_id, row_id
    FROM (SELECT *, json_type(cell) AS kind, json_extract_string(cell, '$') AS text,
                 if(kind = 'VARCHAR', (text > val)::INT - (text < val)::INT,
                    sign(try_cast(text AS DOUBLE) - try_cast(val AS DOUBLE))) AS difference
          FROM cells), dated_columns
    WHERE CASE WHEN cell IS NULL THEN false
               WHEN coalesce(lower(val), 'nan') = 'nan' THEN op = if(kind = 'NULL', '==', '!=')
               WHEN list_contains(names, col) THEN false
               WHEN kind = 'NULL' THEN op = '!='
               ELSE list_contains([['<', '<=', '!='], ['==', '<=', '>='], ['>', '>=', '!=']][difference + 2], op)
          END IS NOT TRUE
)
SELECT document_number, line_id, row_id, text
FROM delivery_report JOIN rules USING (status_code) ANTI JOIN failed USING (document_number, line_id, row_id)
