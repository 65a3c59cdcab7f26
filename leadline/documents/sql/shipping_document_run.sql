-- The entries that the run of 2025-06-15 appends to the register.
SELECT row_number() OVER (ORDER BY row_id) + coalesce((
           SELECT try_cast(regexp_extract(main_cell, '^\d{1,18}$') AS BIGINT) FROM tracker_rows
           WHERE sheet = 'doc_register' ORDER BY row_id DESC LIMIT 1), 0) AS serial,
       row_id, DATE '2025-06-15' AS issued_on, trim(key_cell, ' ') AS batch_id,
       '20250615-PL-' || right(batch_id, 7) || '-V7' AS pl_key, '20250615-CI-' || right(batch_id, 7) || '-V7' AS ci_key
FROM tracker_rows
WHERE sheet = 'doc_worklist' AND batch_id <> ''
