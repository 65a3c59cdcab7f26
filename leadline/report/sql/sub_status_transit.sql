-- Sub statuses of lines at steps 25 to 31.
SELECT * FROM line_sub_status WHERE status_code BETWEEN '25' AND '31'
