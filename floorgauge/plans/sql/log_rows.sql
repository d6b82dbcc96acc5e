SELECT 'shift_log' AS log_name, shift_log_id AS row_id, shift_log_id, created_at FROM shift_log
UNION ALL SELECT 'downtime_events', downtime_event_id, shift_log_id, created_at FROM downtime_events
UNION ALL SELECT 'production_log', production_log_id, shift_log_id, created_at FROM production_log
UNION ALL SELECT 'quality_log', quality_log_id, shift_log_id, created_at FROM quality_log
