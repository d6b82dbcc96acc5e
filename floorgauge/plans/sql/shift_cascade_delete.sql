SELECT log_name, row_id, shift_log_id
FROM ({{log_rows}})
WHERE shift_log_id NOT IN (SELECT shift_log_id FROM shift_voids)
