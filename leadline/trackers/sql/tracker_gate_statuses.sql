-- One verdict per key of the six gate sheets.
SELECT sheet, key_cell,
       CASE sheet WHEN 'payrun' THEN trim(main_cell, ' ')
            WHEN 'telex_ffw' THEN trim(side_cell, ' ')
            WHEN 'fob' THEN coalesce(main_cell, side_cell)
            WHEN 'booking_form' THEN main_cell
            WHEN 'ffw_blockers' THEN if(main_cell IS NULL OR starts_with(side_cell, 'Yes'), 'Yes', 'No')
            ELSE if(bool_or(main_cell IS DISTINCT FROM 'Green1:Released by Supplier(Copy BOL available on VP)')
                        OVER (PARTITION BY sheet, key_cell), 'Not Released', 'Released') END AS verdict
FROM tracker_ingest
WHERE sheet IN ('payrun', 'telex_ffw', 'fob', 'booking_form', 'ffw_blockers', 'telex_supplier')
QUALIFY if(sheet = 'booking_form', is_last, is_first)
