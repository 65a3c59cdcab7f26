-- How many open lines lack each milestone.
SELECT column_name, total_lines, total_lines - filled AS missing_lines,
       100 * missing_lines / nullif(total_lines, 0) AS missing_pct
FROM (UNPIVOT (SELECT count(*) AS total_lines, count(COLUMNS(* EXCLUDE (
                   document_number, line_id, line_ref, batch_id, shipment_number, supplier_payment_terms,
                   historical_anti_po, first_prd_date, final_prd_date, planned_prd, batch_spd, qi_date,
                   pi_applicable, ci_applicable, plt, inco)))
               FROM stage_input_extract)
      ON COLUMNS(* EXCLUDE total_lines) INTO NAME column_name VALUE filled)
