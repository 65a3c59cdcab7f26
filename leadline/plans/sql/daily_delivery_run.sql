-- The published table.
SELECT document_number, line_id, line_ref, po_vendor, batch_id, shipment_number, pending_units, pending_value,
       estimated_delivery, r.status_code, r.sub_code, sub_status, reporting_status, blocker, contact, final_team,
       delay_days, overdue_days, days, days_bucket
FROM delivery_report r JOIN days_late_view USING (document_number, line_id)
