WITH shifts AS ({{keyed_shifts}}),
amounts AS (
    SELECT machine_key, date_key FROM shifts
    UNION ALL BY NAME
    SELECT machine_key, date_key, scrap_pieces AS logged_scrap
    FROM shifts JOIN quality_log USING (shift_log_id)
    UNION ALL BY NAME
    SELECT machine_key, date_key, seconds AS logged_sec
    FROM shifts JOIN ({{timed_stops}}) USING (shift_log_id) WHERE NOT is_planned
    UNION ALL BY NAME
    SELECT machine_key, date_key, scrap_pieces AS oee_scrap, unplanned_downtime_sec AS oee_sec
    FROM ({{oee_transform}})
    UNION ALL BY NAME
    SELECT machine_key, date_key, scrap_pieces AS event_scrap FROM ({{fact_scrap_event}})
    UNION ALL BY NAME
    SELECT machine_key, date_key, downtime_duration_min AS event_min
    FROM ({{fact_downtime_event}}) WHERE NOT is_planned
)
SELECT machine_code, date_key // 100 AS month_key,
       coalesce(sum(COLUMNS('_scrap$')), 0)::BIGINT,
       coalesce(sum(logged_sec), 0)::DECIMAL(20, 6) AS logged_stop_sec,
       coalesce(sum(oee_sec), 0)::DECIMAL(20, 2) AS oee_stop_sec,
       coalesce(60 * sum(event_min), 0)::DECIMAL(20, 2) AS event_stop_sec
FROM amounts
JOIN dim_machine USING (machine_key)
GROUP BY ALL
