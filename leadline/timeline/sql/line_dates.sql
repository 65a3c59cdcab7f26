-- One row per line and date that it has.
SELECT document_number, line_id, field, ts
FROM (UNPIVOT (SELECT * EXCLUDE (line_ref, batch_id, shipment_number, supplier_payment_terms, historical_anti_po,
                                 pi_applicable, ci_applicable, plt, inco)
               FROM stage_input_extract)
      ON COLUMNS(* EXCLUDE (document_number, line_id)) INTO NAME field VALUE ts)
