WITH machine_days AS (
    SELECT machine_code, unnest((SELECT list(full_date) FROM ({{dim_date_build}}))) AS shift_date
    FROM dim_machine
),
numbered AS (SELECT *, unnest([1, 2, 3]) AS number FROM machine_days),
expected AS (
    SELECT shift_date, machine_code, 'SHIFT_' || number AS shift_type,
           timezone('UTC', shift_date + to_hours(8 * number - 2)) AS shift_start_time,
           timezone('UTC', shift_date + to_hours(8 * number + 6)) AS shift_end_time
    FROM numbered
)
SELECT expected.*, count(shift_log_id) AS logged_shifts
FROM expected
LEFT JOIN shift_log USING (shift_date, machine_code, shift_type)
GROUP BY ALL
