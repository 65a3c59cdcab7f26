-- What each batch declares per customs code and currency, and how many of its lines lack a price or a measure.
SELECT batch_id, hs_code, currency, min(line_no) AS first_line_no, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(amount) AS amount, sum(cartons)::BIGINT AS cartons,
       sum(net_kg) AS net_kg, sum(gross_kg) AS gross_kg, sum(volume_cbm) AS volume_cbm,
       count(*) - count(amount) AS unpriced_lines, count(*) - count(net_kg + gross_kg + volume_cbm) AS unmeasured_lines
FROM commercial_invoice_lines
GROUP BY batch_id, hs_code, currency
