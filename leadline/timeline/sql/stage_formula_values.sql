-- The four standard formulas on each line.
SELECT document_number, line_id,
       unnest(['production_end', 'deposit_upload', 'valid_reconfirmation', 'signoff_lead']) AS formula,
       unnest([greatest(receive_first_prd_date + to_days(plt - 24), final_prd_date - to_days(24)),
               if(pi_applicable = 1, supplier_confirmation_date + to_days(1), NULL),
               if(final_prd_date - to_days(24) > prd_reconfirmed_date, NULL, prd_reconfirmed_date),
               NULL]) AS ts_value,
       unnest([NULL, NULL, NULL, if(prd_reconfirmed_date IS NULL, 2, 2 + floor(
           (epoch_us(greatest(prd_reconfirmed_date, final_prd_date - to_days(21))) - epoch_us(prd_reconfirmed_date))
           / 86400e6)::INT)]) AS days_value
FROM stage_input_extract
