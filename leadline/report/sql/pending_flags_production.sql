-- Production steps that are pending on 2025-06-15.
SELECT document_number, line_id, coalesce(pickup_status <> 'Picked' AND COLUMNS('^f_'), false)
FROM (SELECT document_number, line_id, pickup_status,
             packaging_pending AS f_06,
             label_needed AND label_pending <> 'No' AS f_07,
             prd IS NULL AS f_08,
             prd IS NULL OR prd > DATE '2025-06-15' + 24 AS f_09,
             prd IS NULL OR prd > DATE '2025-06-15' + 21 OR prd_reconfirmation IS DISTINCT FROM 'Yes' AS f_10,
             im_line_signoff IS DISTINCT FROM 'Yes' OR batch_compliance <> 'Approved'
                 OR hs_status <> 'Available' AS f_11,
             production_status IS NULL OR production_status NOT IN ('Ready for batching', 'Cargo Picked(SM)') AS f_12,
             batch_id IS NULL OR batch_id = '' AS f_13,
             signoff IS DISTINCT FROM 'Signed-Off' AS f_14
      FROM open_order_lines
      JOIN line_logistics_status USING (document_number, line_id)
      JOIN line_label_status USING (document_number, line_id)
      JOIN line_compliance_status USING (document_number, line_id)
      LEFT JOIN batch_signoff_status USING (batch_id))
