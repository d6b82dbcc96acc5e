WITH required AS (
    SELECT entry_id, to_json(log_inbox) AS entry, unnest(CASE log_name
        WHEN 'shift_log' THEN ['shift_date', 'shift_type', 'machine_code', 'start_time', 'end_time']
        WHEN 'downtime_events'
            THEN ['shift_entry_id', 'start_time', 'end_time', 'is_planned', 'reason_code']
        WHEN 'production_log'
            THEN ['shift_entry_id', 'product_code', 'ideal_cycle_time_sec',
                  'start_time', 'end_time']
        WHEN 'quality_log' THEN ['shift_entry_id', 'product_code']
        ELSE ['log_name']
    END) AS column_name
    FROM log_inbox
)
SELECT DISTINCT entry_id, column_name FROM required WHERE (entry ->> column_name) IS NULL
