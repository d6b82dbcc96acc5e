SELECT * FROM (
    SELECT 'shift_log' AS log_name, shift_log_id AS row_id,
           min(shift_log_id) OVER (PARTITION BY shift_date, shift_type, machine_code) AS first_id
    FROM shift_log
    UNION ALL
    SELECT 'downtime_events', downtime_event_id, min(downtime_event_id) OVER (
        PARTITION BY shift_log_id, start_time, end_time, is_planned, downtime_reason_code, remarks)
    FROM downtime_events
    UNION ALL
    SELECT 'production_log', production_log_id, min(production_log_id) OVER (
        PARTITION BY shift_log_id, product_code, ideal_cycle_time_sec, cavities, total_strokes,
                     start_time, end_time)
    FROM production_log
    UNION ALL
    SELECT 'quality_log', quality_log_id, min(quality_log_id) OVER (
        PARTITION BY shift_log_id, product_code, good_pieces, scrap_pieces, scrap_reason_code)
    FROM quality_log
)
WHERE row_id > first_id
