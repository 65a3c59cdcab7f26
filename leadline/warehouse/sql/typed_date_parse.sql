-- Hand-typed dates, read in the first form that fits.
SELECT row_id, column_name, raw_text, coalesce(one, two, three, four, five) AS parsed,
       CASE WHEN one IS NOT NULL THEN 1 WHEN two IS NOT NULL THEN 2 WHEN three IS NOT NULL THEN 3
            WHEN four IS NOT NULL THEN 4 WHEN five IS NOT NULL THEN 5 END AS form_no
FROM (SELECT DISTINCT *, trim(raw_text, ' ') AS cell,
             if(cell SIMILAR TO '\d{4}-\d\d?-\d\d?', try_strptime(cell, '%Y-%m-%d'), NULL) AS one,
             if(cell SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d', try_strptime(cell, '%Y-%m-%d %X'), NULL) AS two,
             if(cell SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(cell, '%m/%d/%Y'), NULL) AS three,
             if(cell SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(cell, '%d/%m/%Y'), NULL) AS four,
             if(cell SIMILAR TO '\d{4}-\d\d?-\d\d?T\d\d:\d\d:\d\d', try_strptime(cell, '%Y-%m-%dT%X'), NULL) AS five
      FROM (SELECT row_id, unnest(['batch_spd', 'qi_date']) AS column_name, unnest([batch_spd, qi_date]) AS raw_text
            FROM stage_dates))
WHERE raw_text IS NOT NULL
