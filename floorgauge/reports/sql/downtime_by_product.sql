WITH attributed AS (
    SELECT DISTINCT ON (downtime_event_id) product_code, downtime_reason_code, seconds
    FROM ({{timed_stops}}) AS stop
    LEFT JOIN production_log AS run ON run.shift_log_id = stop.shift_log_id
        AND run.start_time <= stop.start_time AND stop.start_time < run.end_time
    WHERE NOT is_planned AND seconds > 0
    ORDER BY run.start_time DESC, production_log_id
)
SELECT product_code, downtime_reason_code, count(*) AS stops,
       sum(seconds)::DECIMAL(20, 6) AS stop_sec
FROM attributed
GROUP BY ALL
