WITH flagged AS (
    SELECT *, coalesce(start_time > max(end_time) OVER (
        PARTITION BY machine_code ORDER BY start_time, downtime_event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ({{machine_stops}})
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY machine_code ORDER BY start_time, downtime_event_id) AS episode
    FROM flagged
)
SELECT machine_code, min(start_time) AS episode_start, max(end_time) AS episode_end,
       count(*) AS stops, count(DISTINCT shift_log_id) AS shifts,
       first(downtime_reason_code ORDER BY start_time, downtime_event_id) AS first_reason_code
FROM numbered
GROUP BY machine_code, episode
