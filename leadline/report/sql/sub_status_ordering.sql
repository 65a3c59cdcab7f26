-- Sub statuses of lines on hold or at steps 01 to 10.
SELECT * FROM line_sub_status WHERE status_code BETWEEN 'A' AND 'D' OR status_code BETWEEN '01' AND '10'
