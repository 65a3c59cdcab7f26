-- The first row of each key of each mapping sheet.
SELECT * FROM mapping_rows QUALIFY row_number() OVER (PARTITION BY sheet, key_cell ORDER BY row_id) = 1
