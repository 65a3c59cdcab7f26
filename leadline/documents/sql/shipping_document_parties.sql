-- The sellers and buyers of each batch, each with its first address that says something, on one line.
WITH named AS (
    SELECT p.batch_id, line_no, unnest(['seller', 'buyer']) AS role,
           unnest([vendor_id::VARCHAR, nullif(trim(subsidiary_no_hierarchy, ' '), '')]) AS party_key,
           unnest([po_vendor, subsidiary_no_hierarchy]) AS name
    FROM packing_list_lines p JOIN open_order_lines USING (document_number, line_id)
), addresses AS (
    SELECT row_id, role, trim(party_key, ' ') AS party_key,
           array_to_string([trim(part, ' ,') FOR part IN regexp_split_to_array(address, '[\r\n]')
                            IF trim(part, ' ,') NOT IN ('', 'None', 'none', 'NaN', 'nan', 'Null', 'null')], ', ') AS text
    FROM party_addresses
)
SELECT batch_id, role, party_key, first(name ORDER BY line_no) AS party_name, any_value(address) AS address,
       min(line_no) AS first_line_no, count(*) AS line_count
FROM named
LEFT JOIN (SELECT role, party_key, first(text ORDER BY row_id) AS address FROM addresses WHERE text <> '' GROUP BY ALL)
    USING (role, party_key)
GROUP BY batch_id, role, party_key, coalesce(party_key, name)
