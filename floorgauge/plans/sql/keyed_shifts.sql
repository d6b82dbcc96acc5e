-- The shifts of known machines, with the machine's attributes and the date as numbers.
SELECT * EXCLUDE (created_at),
       strftime(shift_date, '%Y%m%d')::INT AS date_key,
       strftime(shift_date, '%Y%m')::INT AS month_key
FROM shift_log
JOIN dim_machine USING (machine_code)
