-- The first pending step of each open line, or the dispute step.
SELECT document_number, line_id, if(list_contains(codes, '31'), '31', codes[1]) AS status_code, codes AS pending_codes
FROM (SELECT document_number, line_id, list(upper(flag[3:]) ORDER BY length(flag), flag) AS codes
      FROM (UNPIVOT (SELECT * FROM pending_flags_ordering
                     NATURAL JOIN pending_flags_production
                     NATURAL JOIN pending_flags_pickup
                     NATURAL JOIN pending_flags_transit)
            ON COLUMNS('^f_') INTO NAME flag VALUE is_pending)
      WHERE is_pending
      GROUP BY ALL)
