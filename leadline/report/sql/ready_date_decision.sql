-- Whether each open line's ready date is on plan.
SELECT document_number, line_id,
       CASE WHEN first_prd <= planned_prd + INTERVAL 7 DAY OR prd <= planned_prd + INTERVAL 7 DAY THEN 'No Delay'
            WHEN prd_status IN ('Auto-approved', 'Approved by IM') OR first_prd IS NULL
                OR prd <= accepted_prd + INTERVAL 7 DAY THEN 'Agreed'
            ELSE 'SM Action Pending' END AS prd_decision
FROM open_order_lines
