SELECT shift_log_id,
       sum(if(is_planned, seconds, 0))::DECIMAL(20, 6) AS planned_downtime_sec,
       sum(if(is_planned, 0, seconds))::DECIMAL(20, 6) AS unplanned_downtime_sec
FROM ({{timed_stops}})
GROUP BY ALL
