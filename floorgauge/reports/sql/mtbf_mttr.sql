WITH operating AS (
    SELECT shifts.machine_code, month_key,
           sum(greatest(0, shift_duration_sec - planned_dt_sec - unplanned_dt_sec))::DOUBLE / 3600
               AS operating_hours
    FROM ({{keyed_shifts}}) AS shifts
    JOIN ({{shift_time_audit}}) USING (shift_log_id)
    GROUP BY ALL
),
repairs AS (
    SELECT machine_code, month_key, count(*) AS number, avg(seconds) / 60 AS mttr_minutes
    FROM ({{failures}}) GROUP BY ALL
)
SELECT machine_code, month_key, coalesce(number, 0) AS failures, operating_hours,
       operating_hours / number AS mtbf_hours, mttr_minutes
FROM operating
LEFT JOIN repairs USING (machine_code, month_key)
