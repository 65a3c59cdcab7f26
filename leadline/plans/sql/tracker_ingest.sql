-- The keyed rows of the sheets that apply on Sunday 2025-06-15.
SELECT row_id, sheet, key_cell, nullif(main_cell, '') AS main_cell, nullif(side_cell, '') AS side_cell,
       nullif(note, '') AS note,
       row_id = min(row_id) OVER (PARTITION BY sheet, key_cell) AS is_first,
       row_id = max(row_id) OVER (PARTITION BY sheet, key_cell) AS is_last
FROM tracker_rows
WHERE (sheet_date IS NULL OR sheet_date = DATE '2025-06-13') AND key_cell <> ''
