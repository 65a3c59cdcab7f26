-- Who must act on each open line.
SELECT document_number, line_id, sub_status, phase AS reporting_status, l.accountable, l.responsible, responsibility,
       CASE responsibility WHEN 'CM' THEN a.cm WHEN 'SM' THEN a.sm WHEN 'IM' THEN 'IM Desk' ELSE responsibility END
           AS contact,
       if(length(trim(responsibility, ' ')) <= 3, responsibility, coalesce(t.main_cell, 'Central Team')) AS final_team
FROM (SELECT document_number, line_id, s.main_cell AS sub_status,
             coalesce((SELECT first(reporting_status ORDER BY row_id) FROM mapping_rows
                       WHERE sheet = 'status' AND starts_with(key_cell, status_code)), '') AS phase,
             coalesce(s.accountable, 'NA') AS accountable, coalesce(s.responsible, 'NA') AS responsible,
             CASE WHEN blocker = 'No L2 Status'
                      THEN if(status_code = '25' AND batch_submission = 'Submitted',
                              'NA', coalesce(s.responsible, 'NA'))
                  WHEN b.text IS NULL THEN 'Unassigned'
                  ELSE coalesce(trim(b.owner, ' '), 'NA') END AS responsibility
      FROM line_final_blocker
      JOIN group_payment_status USING (document_number, line_id)
      LEFT JOIN first_mappings s ON s.sheet = 'status' AND s.key_cell = sub_code
      LEFT JOIN (SELECT trim(key_cell, ' ') AS text, first(main_cell ORDER BY row_id) AS owner
                 FROM mapping_rows WHERE sheet = 'blockers' GROUP BY ALL) b ON b.text = trim(blocker, ' ')) l
JOIN line_attributes a USING (document_number, line_id)
LEFT JOIN first_mappings t ON t.sheet = 'teams' AND t.key_cell = responsibility
