SELECT downtime_event_id, shift_log_id, downtime_reason_code,
       least(seconds, (greatest(0, epoch_us(shift_start_time) - epoch_us(start_time))
           + greatest(0, epoch_us(end_time) - epoch_us(shift_end_time))) * 0.000001)::DECIMAL(20, 6)
           AS outside_shift_sec,
       coalesce(stop.is_planned <> reason.is_planned, false) AS contradicts_reason
FROM ({{timed_stops}}) AS stop
JOIN shift_log USING (shift_log_id)
LEFT JOIN dim_downtime_reason AS reason ON reason_code = downtime_reason_code
WHERE outside_shift_sec > 0 OR contradicts_reason
