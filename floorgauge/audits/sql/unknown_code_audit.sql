WITH used (log_name, column_name, code) AS (
    SELECT 'shift_log', 'machine_code', machine_code FROM shift_log
    UNION ALL
    SELECT 'downtime_events', 'downtime_reason_code', downtime_reason_code FROM downtime_events
    UNION ALL SELECT 'production_log', 'product_code', product_code FROM production_log
    UNION ALL SELECT 'quality_log', 'product_code', product_code FROM quality_log
    UNION ALL SELECT 'quality_log', 'scrap_reason_code', scrap_reason_code FROM quality_log
),
known (column_name, code) AS (
    SELECT 'machine_code', machine_code FROM dim_machine
    UNION ALL SELECT 'downtime_reason_code', reason_code FROM dim_downtime_reason
    UNION ALL SELECT 'product_code', product_code FROM dim_product
    UNION ALL SELECT 'scrap_reason_code', scrap_reason_code FROM dim_scrap_reason
),
stray AS (
    SELECT *, count(*) AS row_count
    FROM used ANTI JOIN known USING (column_name, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT stray.*, min(known.code) AS suggested_code
FROM stray
LEFT JOIN known ON known.column_name = stray.column_name
    AND translate(trim(known.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      = translate(trim(stray.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
