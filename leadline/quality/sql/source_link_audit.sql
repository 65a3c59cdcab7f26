-- Repeated rows, missing keys and orphans on six links.
WITH links(link_no, link_name) AS (
    VALUES (1, 'stage_dates.po_number'), (2, 'batch_lines.po_number'), (3, 'po_snapshots.batch_id'),
           (4, 'shipment_lines.po_line_unique_key'), (5, 'shipment_lines.shipment_number'),
           (6, 'shipment_notes.shipment_number')
), children(link_no, row_id, value, is_linked) AS (
    SELECT 1, row_id, po_number, po_number IN (SELECT document_number FROM po_snapshots) FROM stage_dates
    UNION ALL
    SELECT 2, row_id, po_number, po_number IN (SELECT document_number FROM po_snapshots) FROM batch_lines
    UNION ALL
    SELECT 3, row_id, batch_id, batch_id IN (SELECT batch_id FROM batch_lines) FROM po_snapshots
    UNION ALL
    SELECT 4, row_id, po_line_unique_key::VARCHAR, po_line_unique_key IN (SELECT po_line_unique_key FROM po_snapshots)
    FROM shipment_lines
    UNION ALL
    SELECT 5, row_id, shipment_number, shipment_number IN (SELECT shipment_number FROM shipment_headers)
    FROM shipment_lines
    UNION ALL
    SELECT 6, row_id, shipment_number, shipment_number IN (SELECT shipment_number FROM shipment_headers)
    FROM shipment_notes
)
SELECT link_name, count(row_id) AS total_rows, count(row_id) - count(DISTINCT row_id) AS repeated_rows,
       count(DISTINCT row_id) FILTER (value IS NULL OR trim(value, ' ') = '') AS missing_rows,
       count(DISTINCT row_id) FILTER (trim(value, ' ') <> '' AND is_linked) AS linked_rows,
       count(DISTINCT row_id) FILTER (trim(value, ' ') <> '' AND is_linked IS NOT TRUE) AS orphan_rows
FROM links LEFT JOIN children USING (link_no)
GROUP BY link_name
