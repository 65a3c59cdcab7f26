-- The columns that the rules of example_edits.toml write to, with those five rules spelt out.
WITH lines AS (
    SELECT document_number, line_id, status_code, override_text, pending_units,
           coalesce(COLUMNS(['contact', 'final_team', 'vendor_team']), ''),
           status_code = '09' AND override_text NOT IN ('', 'On-Track') AS is_reviewed
    FROM delivery_report JOIN line_overrides USING (document_number, line_id, status_code)
)
SELECT document_number, line_id, status_code, override_text,
       CASE WHEN is_reviewed THEN 'Review' WHEN status_code = 'B' AND vendor_team IN ('', 'Unrouted') THEN 'Assign'
            ELSE '' END AS escalation,
       if(is_reviewed AND pending_units >= 2400 AND contact <> 'control_tower',
          concat_ws(' | ', nullif(contact, ''), 'control_tower'), contact) AS contact,
       if(status_code = 'B' AND final_team <> 'SM', concat_ws(' | ', nullif(final_team, ''), 'SM'), final_team) AS final_team,
       if(status_code = 'B' AND vendor_team = '', 'Unrouted', vendor_team) AS vendor_team
FROM lines
