SELECT shift_log_id,
       shift_start_time + INTERVAL 240 MINUTE AS start_time,
       shift_start_time + INTERVAL 270 MINUTE AS end_time,
       true AS is_planned, 'MEAL_PAUSE' AS downtime_reason_code,
       shift_log_id IN (
           SELECT stop.shift_log_id FROM downtime_events AS stop
           WHERE stop.downtime_reason_code = 'MEAL_PAUSE'
       ) AS already_logged
FROM shift_log
