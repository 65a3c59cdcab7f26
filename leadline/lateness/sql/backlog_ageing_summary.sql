-- The backlog by phase, team and bucket, with subtotals.
SELECT (3 - bit_count(grouping(reporting_status, final_team, days_bucket)))::INT AS depth,
       reporting_status, final_team, days_bucket,
       count(*) AS line_count, count(DISTINCT document_number) AS order_count,
       coalesce(sum(pending_units), 0)::BIGINT AS pending_units, coalesce(sum(pending_value), 0) AS pending_value
FROM delivery_report JOIN days_late_view USING (document_number, line_id)
GROUP BY ROLLUP (reporting_status, final_team, days_bucket)
