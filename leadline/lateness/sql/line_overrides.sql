-- The override remark of each open line.
WITH matched AS (
    SELECT document_number, line_id,
           list_reduce(list(text ORDER BY row_id),
                       lambda so_far, more: if(so_far = more, more, so_far || ' | ' || more)) AS remarks
    FROM override_matches
    GROUP BY document_number, line_id
)
SELECT document_number, line_id, status_code, coalesce(remarks, if(overdue_days <= 0, 'On-Track', '')) AS override_text
FROM line_delay_days LEFT JOIN matched USING (document_number, line_id)
