-- Every row of the three facts, identified by what it was made from instead of by dimension keys.
SELECT 'oee_transform' AS fact_name, machine_code, date_key // 100 AS month_key,
       shift_log_id || '/' || product_code AS origin, oee_pct::DECIMAL(24, 4) AS amount
FROM ({{oee_transform}})
JOIN dim_machine USING (machine_key)
JOIN dim_product USING (product_key)
UNION ALL
SELECT 'fact_downtime_event', machine_code, month_key, downtime_event_id::VARCHAR,
       (epoch_us(end_time) - epoch_us(start_time) + 300000) // 600000 * 0.01
FROM downtime_events
JOIN ({{keyed_shifts}}) USING (shift_log_id)
WHERE end_time > start_time AND downtime_reason_code IN (SELECT reason_code FROM dim_downtime_reason)
UNION ALL
SELECT 'fact_scrap_event', machine_code, month_key, quality_log_id::VARCHAR, scrap_pieces
FROM quality_log
JOIN ({{keyed_shifts}}) USING (shift_log_id)
JOIN dim_product USING (product_code)
JOIN dim_scrap_reason USING (scrap_reason_code)
WHERE scrap_pieces > 0
