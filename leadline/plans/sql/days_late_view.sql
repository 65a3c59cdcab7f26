-- The days late that are shown for each open line.
SELECT document_number, line_id, status_code, sub_code, delay_days, delay_bucket, overdue_days, overdue_bucket,
       coalesce(nullif(override_text, ''), overdue_days::VARCHAR, overdue_bucket) AS days,
       coalesce(nullif(override_text, ''), overdue_bucket) AS days_bucket
FROM line_delay_days JOIN line_overrides USING (document_number, line_id, status_code)
