WITH flagged AS (
    SELECT machine_code, downtime_reason_code, start_time,
           start_time > lag(start_time) OVER stops + INTERVAL 8 HOUR AS opens
    FROM downtime_events
    JOIN shift_log USING (shift_log_id)
    WHERE NOT is_planned AND end_time > start_time
    WINDOW stops AS (PARTITION BY machine_code, downtime_reason_code ORDER BY start_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER stops AS series
    FROM flagged
    WINDOW stops AS (PARTITION BY machine_code, downtime_reason_code ORDER BY start_time)
)
SELECT machine_code, downtime_reason_code,
       min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS stops
FROM numbered
GROUP BY machine_code, downtime_reason_code, series
HAVING stops >= 3
