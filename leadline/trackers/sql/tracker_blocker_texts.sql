-- The first blocker per sheet and key.
SELECT sheet, lookup_key,
       CASE WHEN sheet = 'compliance' AND side_cell = 'Yes' THEN 'Compliance Blocker Resolved'
            WHEN main_cell IS NULL OR (main_cell = '0' AND sheet IN ('spd', 'g2', 'g4'))
                OR (main_cell = ' ' AND sheet IN ('g2', 'g4'))
                THEN 'No ' || CASE sheet WHEN 'prepayment' THEN 'PI Blocker' WHEN 'compliance' THEN 'Compliance Blocker'
                                   WHEN 'telex_ffw' THEN 'FFW Telex Blocker' WHEN 'telex_supplier' THEN 'Telex Blocker'
                                   WHEN 'ffw_status' THEN 'FFW Comment' ELSE upper(sheet) || ' Blocker' END
                     || ' Mentioned'
            WHEN sheet = 'g4' THEN trim(main_cell, ' ')
            ELSE main_cell END AS blocker
FROM (SELECT *, if(sheet = 'telex_supplier', side_cell, key_cell) AS lookup_key FROM tracker_ingest)
WHERE lookup_key IS NOT NULL AND sheet IN (
    'prd', 'cprd', 'g2', 'g4', 'qc', 'spd', 'prepayment', 'compliance', 'ffw_status', 'telex_ffw', 'telex_supplier')
QUALIFY row_number() OVER (PARTITION BY sheet, lookup_key ORDER BY row_id) = 1
