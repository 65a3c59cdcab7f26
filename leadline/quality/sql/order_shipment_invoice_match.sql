-- Ordered, shipped, received and billed quantities of each line key.
SELECT po_line_unique_key, o.quantity AS ordered_units, coalesce(s.shipped, 0)::BIGINT AS shipped_units,
       coalesce(s.received, 0)::BIGINT AS received_units, coalesce(b.quantity, 0) AS billed_units,
       coalesce(b.amount_eur, 0) AS billed_eur,
       CASE WHEN o.row_id IS NULL THEN 'no_order' WHEN ordered_units IS NULL THEN 'no_quantity'
            WHEN shipped_units > ordered_units THEN 'over_shipped'
            WHEN received_units > ordered_units THEN 'over_received'
            WHEN billed_units > ordered_units THEN 'over_billed'
            WHEN abs(billed_eur - billed_units * item_rate_eur) > 0.995 THEN 'price_gap'
            WHEN received_units = ordered_units AND billed_units = ordered_units THEN 'matched'
            ELSE 'incomplete' END AS verdict
FROM newest_by_line_key o
FULL JOIN (SELECT po_line_unique_key, sum(quantity_expected) AS shipped, sum(quantity_received) AS received
           FROM (SELECT DISTINCT * FROM shipment_lines) WHERE po_line_unique_key IS NOT NULL GROUP BY ALL) s
    USING (po_line_unique_key)
FULL JOIN line_invoice_rollup b USING (po_line_unique_key)
