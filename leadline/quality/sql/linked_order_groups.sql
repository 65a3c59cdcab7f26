-- Each order with the smallest order that can be reached from it.
WITH RECURSIVE members AS (
    SELECT po_number, 'batch ' || nullif(batch_id, '') AS carrier FROM batch_lines WHERE po_number <> ''
    UNION
    SELECT po, 'shipment ' || nullif(shipment_number, '') FROM shipment_lines WHERE po <> ''
), reached(po_number, origin) AS (
    SELECT po_number, po_number FROM members
    UNION
    SELECT other.po_number, origin
    FROM reached JOIN members own USING (po_number) JOIN members other USING (carrier)
    WHERE origin < other.po_number
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT po_number, min(origin) AS group_id FROM reached GROUP BY po_number)
