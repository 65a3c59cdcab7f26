-- Snapshots that name their order, with whether they show the line as open.
SELECT *,
       coalesce(final_status NOT IN ('Closed', 'Legacy Closed', 'Fully Billed') AND quantity > quantity_fulfilled
                AND scm_po_scm_memo IS DISTINCT FROM 'import_ic_flow', false) AS is_open,
       quantity - quantity_fulfilled AS pending_units,
       (quantity - quantity_fulfilled) * item_rate_eur AS pending_value
FROM po_snapshots
WHERE trim(document_number, ' ') <> ''
