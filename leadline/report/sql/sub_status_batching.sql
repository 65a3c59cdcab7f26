-- Sub statuses of lines at steps 11 to 18.
SELECT * FROM line_sub_status WHERE status_code BETWEEN '11' AND '18'
