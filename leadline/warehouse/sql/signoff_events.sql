-- Packing-list events that set a sign-off state.
SELECT split_part(shipment_batch_id_pl_id, '#', 1) AS batch_id, sequence_number, approximate_ts, status,
       CASE WHEN status = 'accepted-ffw' THEN 'Signed-Off'
            WHEN status = 'accepted-sm' THEN '14c. FFW Sign-Off Missing'
            WHEN status IN ('uploaded', 'ocr1-accepted', 'ocr2-accepted', 'ocr2-rejected')
                THEN '14b. SM Sign-Off Missing'
            WHEN status = 'rejected-ffw' THEN '14a. Documents Missing' END AS signoff,
       CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S') END AS version_created
FROM portal_log
WHERE log_name = 'packing_list' AND length(batch_id) = 12 AND signoff IS NOT NULL
