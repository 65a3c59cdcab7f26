-- Each open line's entry on eleven tracker sheets.
SELECT document_number, line_id,
       coalesce(by_line.notes['compliance'], 'Not in Compliance Sheet') AS l2_compliance,
       coalesce(by_line.notes['prd'], 'Not in PRD Sheet') AS l2_prd,
       coalesce(by_line.notes['cprd'], 'Not in CPRD Sheet') AS l2_cprd,
       coalesce(by_line.notes['g2'], 'Not in G2 Sheet') AS l2_g2,
       coalesce(by_line.notes['qc'], 'Not in QC Sheet') AS l2_qc,
       coalesce(by_order.notes['prepayment'], 'Not in PI Sheet') AS l2_pi,
       coalesce(by_batch.notes['g4'], 'Not in G4 Sheet') AS l2_g4,
       coalesce(by_batch.notes['spd'], 'Not in SPD Sheet') AS l2_spd,
       coalesce(by_batch.notes['ffw_status'], 'Not in FFW Sheet') AS l2_pickup,
       coalesce(by_batch.notes['telex_supplier'], 'Not in Telex Sheet') AS l2_telex_supplier,
       coalesce(by_shipment.notes['telex_ffw'], 'Not in FFW Telex Sheet') AS l2_telex_ffw
FROM open_order_lines
JOIN line_shipment_link USING (document_number, line_id)
LEFT JOIN notes_by_key by_line ON by_line.lookup_key = line_ref
LEFT JOIN notes_by_key by_order ON by_order.lookup_key = document_number
LEFT JOIN notes_by_key by_batch ON by_batch.lookup_key = batch_id
LEFT JOIN notes_by_key by_shipment ON by_shipment.lookup_key = shipment_number
