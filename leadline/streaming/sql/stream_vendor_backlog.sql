-- Each vendor's open backlog once all snapshots have arrived.
SELECT po_vendor, count(*) AS open_lines, sum(pending_units)::BIGINT AS pending_units,
       coalesce(sum(pending_value), 0) AS pending_value
FROM open_order_lines GROUP BY po_vendor
