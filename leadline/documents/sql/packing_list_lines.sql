-- The numbered lines of each batch, with names cut to three printed lines.
SELECT document_number, line_id, batch_id,
       (row_number() OVER (PARTITION BY batch_id ORDER BY document_number, line_id))::INT AS line_no, item, quantity,
       CASE WHEN length(name) <= 96 THEN name
            ELSE coalesce(rtrim(nullif(regexp_extract(name, '(?s)^.{74,92}[ ,-]'), ''), ' '), left(name, 93)) || '...'
       END AS printed_name,
       ceil(length(name) / 32)::INT AS lines_needed
FROM open_order_lines
LEFT JOIN (SELECT trim(item, ' ') AS code, first(product_name ORDER BY row_id) AS name FROM product_master GROUP BY ALL)
    ON code = trim(item, ' ')
WHERE batch_id <> '' AND item <> ''
