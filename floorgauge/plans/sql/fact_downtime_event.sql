SELECT date_key, machine_key, reason_key, shift_type,
       ((epoch_us(end_time) - epoch_us(start_time) + 300000) // 600000 * 0.01)::DECIMAL(8, 2)
           AS downtime_duration_min,
       downtime_events.is_planned
FROM downtime_events
JOIN ({{keyed_shifts}}) USING (shift_log_id)
JOIN dim_downtime_reason ON reason_code = downtime_reason_code
WHERE end_time > start_time
