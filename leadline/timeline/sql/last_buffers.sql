-- The last row of each code on the buffers sheet.
SELECT key_cell, buffer_days, keep_future FROM mapping_rows
WHERE sheet = 'buffers'
QUALIFY row_number() OVER (PARTITION BY key_cell ORDER BY row_id DESC) = 1
