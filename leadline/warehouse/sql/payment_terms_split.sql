-- Payment terms read by the place of each number.
SELECT po_line_unique_key, supplier_payment_terms,
       CASE WHEN regexp_full_match(pi, '\d{1,9}') THEN pi::INT END AS pi_value,
       CASE WHEN regexp_full_match(ci, '\d{1,9}') THEN ci::INT WHEN ci = '' THEN 0 END AS ci_value,
       CASE WHEN regexp_full_match(bl, '\d{1,9}') THEN bl::INT WHEN bl = '' THEN 0 END AS bl_value,
       CASE WHEN regexp_full_match(credit, '\d{1,9}') THEN credit::INT WHEN credit = '' THEN 0 END AS bl_days
FROM (SELECT DISTINCT po_line_unique_key, supplier_payment_terms, coalesce(supplier_payment_terms, '') AS terms,
             split_part(terms, '%', 1) AS pi,
             split_part(split_part(terms, '%', 2), 'd ', 2) AS ci,
             split_part(split_part(terms, '%', 3), 'd ', 2) AS bl,
             split_part(split_part(split_part(terms, '%', 4), ' ', 3), 'd', 1) AS credit
      FROM po_snapshots
      WHERE po_line_unique_key IS NOT NULL)
