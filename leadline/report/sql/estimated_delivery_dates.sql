-- The expected delivery day of each open line.
SELECT document_number, line_id, reached::DATE + allowance AS estimated_delivery, basis
FROM open_order_lines JOIN line_shipment_link USING (document_number, line_id),
     LATERAL (VALUES (1, 'delivered_at', delivered_at, 0), (2, 'arrived_at', arrived_at, 15),
                     (3, 'shipped_at', shipped_at, 40), (4, 'cargo_pickup_at', cargo_pickup_at, 50),
                     (5, 'gate_in_at', gate_in_at, 45), (6, 'batch_pickup_at', batch_pickup_at, 50),
                     (7, 'confirmed_crd', confirmed_crd, 45), (8, 'planned_prd', planned_prd, 55),
                     (9, 'run_date', TIMESTAMP '2025-06-15', 100)) milestones(place, basis, reached, allowance)
WHERE reached IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_number, line_id ORDER BY place) = 1
