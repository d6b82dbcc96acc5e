SELECT product_code, month_key, count(*) AS runs, count(DISTINCT shift_log_id) AS shifts,
       count(DISTINCT machine_code) AS machines, count(DISTINCT operator_id) AS operators
FROM production_log
JOIN (SELECT *, strftime(shift_date, '%Y%m')::INT AS month_key FROM shift_log) USING (shift_log_id)
GROUP BY product_code, ROLLUP (month_key)
