SELECT shift_log_id, machine_code, shift_type, shift_date,
       ((epoch_us(shift_end_time) - epoch_us(shift_start_time)) * 0.000001)::DECIMAL(20, 6)
           AS shift_duration_sec,
       coalesce(planned_downtime_sec, 0) AS planned_dt_sec,
       coalesce(unplanned_downtime_sec, 0) AS unplanned_dt_sec
FROM shift_log
LEFT JOIN ({{downtime_summary}}) USING (shift_log_id)
