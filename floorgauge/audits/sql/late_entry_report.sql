WITH delays AS (
    SELECT log_name, shift_date,
           (epoch_us(entry.created_at) - epoch_us(shift_end_time)) / 3600000000 AS hours
    FROM ({{log_rows}}) AS entry
    JOIN shift_log USING (shift_log_id)
)
SELECT log_name, shift_date, count(*) AS row_count, count(*) - count(hours) AS undated_rows,
       count(*) FILTER (hours > 24) AS late_rows, count(*) FILTER (hours > 168) AS very_late_rows,
       max(hours) AS max_delay_hours
FROM delays
GROUP BY ALL
