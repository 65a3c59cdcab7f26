-- Each current entry held against every earlier day of its sheet.
WITH entries AS (
    SELECT sheet, sheet_date, key_cell, nullif(trim(main_cell, ' '), '') AS blocker
    FROM tracker_rows
    WHERE sheet_date <= DATE '2025-06-13' AND key_cell <> ''
    QUALIFY row_number() OVER (PARTITION BY sheet, sheet_date, key_cell ORDER BY row_id) = 1
), looking_back AS (
    SELECT today.sheet, today.key_cell, today.blocker, earlier.sheet_date,
           bool_and(e.key_cell IS NOT NULL) OVER back AS still_listed,
           bool_and(e.key_cell IS NOT NULL AND e.blocker IS NOT DISTINCT FROM today.blocker) OVER back AS still_same
    FROM entries today
    JOIN (SELECT DISTINCT sheet, sheet_date FROM entries) earlier USING (sheet)
    LEFT JOIN entries e ON e.sheet = today.sheet AND e.key_cell = today.key_cell AND e.sheet_date = earlier.sheet_date
    WHERE today.sheet_date = DATE '2025-06-13'
    WINDOW back AS (PARTITION BY today.sheet, today.key_cell ORDER BY earlier.sheet_date DESC)
)
SELECT sheet, key_cell, blocker, min(sheet_date) AS listed_since, count(*)::INT AS listed_days,
       count_if(still_same)::INT AS same_blocker_days
FROM looking_back WHERE still_listed GROUP BY ALL
