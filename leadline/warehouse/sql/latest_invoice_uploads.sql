-- The newest portal event per order and invoice type.
SELECT vendor_id_po_number, string_split(invoice_type_invoice_id, '#')[1] AS invoice_type,
       regexp_extract(vendor_id_po_number, '(?s)#(.{0,8})', 1) AS po_number,
       sequence_number, approximate_ts, status,
       CASE WHEN status IN ('uploaded', 'ocr1-accepted', 'ocr2-accepted') THEN '04a. SM Review Pending'
            WHEN status IN ('accepted', 'pending-ns') THEN '04b. Accounting Approval Pending'
            WHEN status = 'paid' THEN '05a. Approved'
            WHEN status IN ('open-ns', 'rejected-ns') THEN '05b. Pending Approval'
            ELSE '03. PI Upload Pending' END AS portal_status
FROM portal_log
WHERE log_name = 'invoice' AND vendor_id_po_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_id_po_number, invoice_type ORDER BY approximate_ts DESC, sequence_number DESC) = 1
