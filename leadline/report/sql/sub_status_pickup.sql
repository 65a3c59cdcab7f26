-- Sub statuses of lines at steps 19 to 24.
SELECT * FROM line_sub_status WHERE status_code BETWEEN '19' AND '24'
