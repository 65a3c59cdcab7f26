-- On-time and in-full deliveries per vendor and month, for lines due before 2025-06-15.
SELECT po_vendor, date_trunc('month', due)::DATE AS due_month, count(*) AS due_lines,
       count(*) FILTER (is_punctual) AS on_time, count(*) FILTER (is_complete) AS in_full,
       count(*) FILTER (is_punctual AND is_complete) AS perfect, perfect / due_lines AS perfect_rate
FROM (SELECT *, quantity_fulfilled >= quantity AS is_complete,
             EXISTS (SELECT 1 FROM stage_dates s WHERE s.po_number = l.document_number AND s.line_id = l.line_id
                         AND s.actual_delivery_date::DATE <= l.due) AS is_punctual
      FROM (SELECT *, planned_prd::DATE + 55 AS due FROM line_snapshots
            QUALIFY row_number() OVER (
                PARTITION BY document_number, line_id ORDER BY snapshot_datetime DESC, row_id DESC) = 1) l)
WHERE due < DATE '2025-06-15' AND scm_po_scm_memo IS DISTINCT FROM 'import_ic_flow'
GROUP BY po_vendor, due_month
