-- The payment state of each open line's batch and shipment.
WITH members AS (
    SELECT p.*, unnest(['batch', 'inb']) AS kind, unnest([nullif(batch_id, ''), shipment_number]) AS group_key
    FROM line_payment_status p
    JOIN open_order_lines USING (document_number, line_id)
    JOIN line_shipment_link USING (document_number, line_id)
), spread AS (
    SELECT document_number, line_id, kind,
           CASE WHEN group_key IS NOT NULL AND bool_or(line_type = 'BL') OVER g THEN 'BL' ELSE line_type END AS type,
           CASE WHEN group_key IS NULL THEN line_submission
                WHEN bool_or(line_submission = 'Not Submitted') OVER g THEN 'Not Submitted'
                ELSE 'Submitted' END AS submission,
           CASE WHEN group_key IS NULL THEN line_payment
                WHEN bool_or(line_payment = 'Not Paid') OVER g THEN 'Not Paid' ELSE 'Paid' END AS payment,
           CASE WHEN group_key IS NULL THEN line_approval
                WHEN bool_or(line_approval = 'Reject') OVER g THEN 'Reject'
                WHEN bool_or(line_approval = 'Not In Payment Sheet') OVER g THEN 'Not In Payment Sheet'
                WHEN bool_and(line_approval = 'Pay') OVER g THEN 'Pay' ELSE 'On Hold' END AS approval
    FROM members
    WINDOW g AS (PARTITION BY kind, group_key)
)
SELECT document_number, line_id,
       b.type AS batch_type, b.submission AS batch_submission, b.payment AS batch_payment, b.approval AS batch_approval,
       s.type AS inb_type, s.submission AS inb_submission, s.payment AS inb_payment, s.approval AS inb_approval
FROM spread b JOIN spread s USING (document_number, line_id)
WHERE b.kind = 'batch' AND s.kind = 'inb'
