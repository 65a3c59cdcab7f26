-- The newest header of each numbered shipment.
SELECT * FROM shipment_headers
WHERE shipment_number <> ''
QUALIFY row_number() OVER (PARTITION BY shipment_number ORDER BY snapshot_date DESC, row_id DESC) = 1
