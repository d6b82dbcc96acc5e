-- The offset puts the new shift ids beyond any stored one.
WITH loaded AS (
    SELECT *, parent_id + (1::HUGEINT << 64) AS shift_log_id
    FROM ({{entry_statuses}}) WHERE status = 'loaded'
),
dim_machine AS ({{dim_machine_seed}}),
dim_product AS ({{dim_product_seed}}),
shift_log AS (
    FROM shift_log
    UNION ALL BY NAME
    SELECT shift_log_id, shift_date, shift_type, machine_code,
           start_time AS shift_start_time, end_time AS shift_end_time
    FROM loaded WHERE log_name = 'shift_log'
),
downtime_events AS (
    FROM downtime_events
    UNION ALL BY NAME
    SELECT shift_log_id, start_time, end_time, is_planned
    FROM loaded WHERE log_name = 'downtime_events'
),
production_log AS (
    FROM production_log
    UNION ALL BY NAME
    SELECT shift_log_id, product_code, ideal_cycle_time_sec,
           coalesce(cavities, 1) AS cavities, coalesce(total_strokes, 0) AS total_strokes
    FROM loaded WHERE log_name = 'production_log'
),
quality_log AS (
    FROM quality_log
    UNION ALL BY NAME
    SELECT shift_log_id, product_code,
           coalesce(good_pieces, 0) AS good_pieces, coalesce(scrap_pieces, 0) AS scrap_pieces
    FROM loaded WHERE log_name = 'quality_log'
)
SELECT machine_code, date_key // 100 AS month_key, {{mean_columns}}
FROM ({{accepted_oee_rows}})
JOIN dim_machine USING (machine_key)
GROUP BY ALL
