-- The newest block of each item in each market that it was ordered for.
SELECT item, market_place, operating_status, block_reason_code, stock_impact,
       CASE WHEN stock_impact = 'None' THEN 'No Blocker'
            WHEN stock_impact = 'Reroute to non-Blocked Geo or Cancel PO' THEN 'Reroute or Cancel'
            WHEN stock_impact = 'On Hold' AND operating_status = 'F' THEN 'Cancel PO'
            ELSE stock_impact END AS block_action
FROM (SELECT item, row_id, generate_subscripts(market_states, 1) AS entry_no, unnest(market_states, recursive := true)
      FROM product_master) m
WHERE trim(block_reason_code, ' ') <> '' AND EXISTS (
    SELECT 1 FROM po_snapshots p
    WHERE p.item = m.item AND p.marketplace_header = m.market_place AND quantity > coalesce(quantity_fulfilled, 0))
QUALIFY row_number() OVER (
    PARTITION BY item, market_place ORDER BY snapshot_date DESC NULLS LAST, row_id DESC, entry_no DESC) = 1
