-- One row per product row and market with a customs code.
SELECT DISTINCT *,
       if(lower(trim(hs_code, ' ')) IN ('none', 'prohibited', 'prohibited (add/cvd)', 'anti dumping applicable'),
          'HS Code Missing', 'Available') AS hs_status
FROM (SELECT row_id, unnest(['Pan-EU', 'UK', 'US', 'CA']) AS market, trim(item, ' ') AS item,
             unnest([hs_code_eu, hs_code_uk, hs_code_us, hs_code_ca]) AS hs_code
      FROM product_master)
WHERE item IS NOT NULL AND hs_code <> ''
