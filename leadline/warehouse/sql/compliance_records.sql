-- The first verdict per item, market and vendor.
SELECT item, if(marketplace IN ('BE', 'DE', 'ES', 'FR', 'IT', 'NL', 'PL', 'SE'), 'Pan-EU', marketplace) AS market,
       coalesce(regexp_extract(vendor, '^[^[:space:]]*'), '') AS vendor_code,
       trim(compliance_status, ' ') AS compliance_status, test_results
FROM (SELECT trim(item, ' ') AS item, row_id, generate_subscripts(compliance, 1) AS entry_no,
             unnest(compliance, recursive := true)
      FROM product_master)
WHERE item IS NOT NULL AND marketplace IS NOT NULL AND trim(compliance_status, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY item, market, vendor_code ORDER BY row_id, entry_no) = 1
