-- Orders not confirmed in time on 2025-06-15, once the whole log has arrived.
SELECT po_number, if(confirmed_at IS NULL, 'unconfirmed', 'confirmed_late') AS alert, listed_at, due_at, confirmed_at
FROM (SELECT po_number, min(approximate_ts) AS listed_at, listed_at + INTERVAL 3 DAY AS due_at,
             min(approximate_ts) FILTER (status = 'confirmed') AS confirmed_at
      FROM portal_log WHERE log_name = 'order' AND po_number IS NOT NULL GROUP BY po_number)
WHERE coalesce(confirmed_at, TIMESTAMP '2025-06-15') > due_at
