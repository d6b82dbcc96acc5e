WITH edges AS (
    SELECT shift_log_id, is_planned, unnest([1, -1]) AS change,
           unnest([greatest(start_time, shift_start_time), least(end_time, shift_end_time)])
               AS instant
    FROM downtime_events
    JOIN shift_log USING (shift_log_id)
    WHERE start_time < shift_end_time AND end_time > shift_start_time
),
stretches AS (
    SELECT shift_log_id,
           (epoch_us(lead(instant) OVER timeline) - epoch_us(instant)) * 0.000001 AS seconds,
           sum(if(is_planned, change, 0)) OVER timeline > 0 AS planned,
           sum(if(is_planned, 0, change)) OVER timeline > 0 AS unplanned
    FROM edges
    WINDOW timeline AS (PARTITION BY shift_log_id ORDER BY instant)
),
covered AS (
    SELECT shift_log_id, sum(seconds) FILTER (planned) AS planned_sec,
           sum(seconds) FILTER (unplanned AND NOT planned) AS unplanned_sec
    FROM stretches GROUP BY ALL
)
SELECT shift_log_id,
       coalesce(planned_sec, 0)::DECIMAL(20, 6) AS net_planned_sec,
       coalesce(unplanned_sec, 0)::DECIMAL(20, 6) AS net_unplanned_sec,
       (shift_duration_sec - net_planned_sec - net_unplanned_sec)::DECIMAL(20, 6) AS running_sec,
       (planned_dt_sec + unplanned_dt_sec - net_planned_sec - net_unplanned_sec)::DECIMAL(20, 6)
           AS overcount_sec
FROM ({{shift_time_audit}})
LEFT JOIN covered USING (shift_log_id)
