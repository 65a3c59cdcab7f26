-- The note that explains each open line's status.
SELECT document_number, line_id, status_code, sub_code,
       CASE WHEN status_code = 'D' THEN md_blocker
            WHEN status_code = 'B' OR sub_code = '11a' THEN l2_compliance
            WHEN status_code IN ('03', '04') THEN l2_pi
            WHEN status_code = '08' THEN l2_prd
            WHEN sub_code = '10a' THEN l2_cprd
            WHEN status_code = '12' THEN l2_g2
            WHEN sub_code IN ('14a', '14b') THEN l2_g4
            WHEN status_code = '17' OR sub_code = '20a' THEN l2_qc
            WHEN sub_code IN ('19b', '19d') THEN l2_spd
            WHEN status_code IN ('20', '21', '22') AND production_status = 'Cargo Picked(SM)' THEN production_status
            WHEN sub_code IN ('14c', '20b') OR status_code IN ('18', '22', '23', '24') THEN l2_pickup
            WHEN sub_code IN ('28a', '28b', '28d', '28e') THEN l2_telex_supplier
            WHEN sub_code IN ('28c', '28f') THEN l2_telex_ffw
            ELSE 'No L2 Status' END AS blocker
FROM line_sub_status
JOIN open_order_lines USING (document_number, line_id)
JOIN line_compliance_status USING (document_number, line_id)
JOIN line_blocker_notes USING (document_number, line_id)
