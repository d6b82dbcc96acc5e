SELECT DISTINCT ON (later.shift_log_id)
       later.shift_log_id, machine_code, later.shift_date, earlier.shift_log_id AS earlier_shift_id,
       ((epoch_us(least(later.shift_end_time, earlier.shift_end_time))
           - epoch_us(later.shift_start_time)) * 0.000001)::DECIMAL(20, 6) AS overlap_sec
FROM shift_log AS later
JOIN shift_log AS earlier USING (machine_code)
WHERE (earlier.shift_start_time, earlier.shift_log_id)
          < (later.shift_start_time, later.shift_log_id)
  AND later.shift_start_time < earlier.shift_end_time
ORDER BY earlier.shift_end_time DESC, earlier.shift_log_id DESC
