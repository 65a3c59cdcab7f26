-- The true counts that the sketches estimate.
SELECT (2 - bit_count(grouping(marketplace_header, month_start)))::INT AS depth, marketplace_header, month_start,
       count(DISTINCT document_number) AS order_count, count(DISTINCT (document_number, line_id)) AS line_count,
       count(DISTINCT nullif(item, '')) AS item_count, count(DISTINCT nullif(batch_id, '')) AS batch_count
FROM (SELECT *, date_trunc('month', snapshot_datetime)::DATE AS month_start FROM line_snapshots)
GROUP BY ROLLUP (marketplace_header, month_start)
