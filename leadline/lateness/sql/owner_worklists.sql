-- Each contact's twenty most overdue lines.
SELECT contact,
       (row_number() OVER (PARTITION BY contact
                           ORDER BY overdue_days DESC, pending_value DESC NULLS LAST, document_number, line_id))::INT
           AS place,
       document_number, line_id, status_code, blocker, overdue_days, pending_value,
       count(*) OVER (PARTITION BY contact) AS overdue_lines
FROM delivery_report
JOIN line_delay_days USING (document_number, line_id, status_code)
JOIN line_overrides USING (document_number, line_id, status_code)
WHERE overdue_days > 0 AND override_text = ''
QUALIFY place <= 20
