WITH loaded AS (FROM ({{entry_statuses}}) WHERE status = 'loaded'),
days AS (
    SELECT load_day,
           if(row_number() OVER (ORDER BY load_day) <= count(*) OVER () // 2, 1, 2) AS attempt
    FROM (SELECT DISTINCT load_day FROM loaded)
)
SELECT load_day AS shift_date, log_name, count(*) AS rows_added, attempt
FROM loaded
JOIN days USING (load_day)
GROUP BY ALL
