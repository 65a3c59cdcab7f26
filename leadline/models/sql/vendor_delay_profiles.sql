-- The profiles that the vendor segments are made of.
SELECT vendor_id, coalesce(avg(delay_days) FILTER (stage_id = '02'), 0) AS delay_02,
       coalesce(avg(delay_days) FILTER (stage_id = '08'), 0) AS delay_08,
       coalesce(avg(delay_days) FILTER (stage_id = '10'), 0) AS delay_10,
       coalesce(avg(delay_days) FILTER (stage_id = '12'), 0) AS delay_12,
       coalesce(avg(delay_days) FILTER (stage_id = '14'), 0) AS delay_14
FROM stage_timeline JOIN open_order_lines USING (document_number, line_id)
WHERE vendor_id IS NOT NULL AND stage_id IN ('02', '08', '10', '12', '14')
GROUP BY vendor_id
HAVING count(delay_days) >= 10
