WITH keys (rule_name, key_value) AS (
    SELECT 'shift_log', shift_log_id::TEXT FROM shift_log
    UNION ALL SELECT 'downtime_events', downtime_event_id::TEXT FROM downtime_events
    UNION ALL SELECT 'production_log', production_log_id::TEXT FROM production_log
    UNION ALL SELECT 'quality_log', quality_log_id::TEXT FROM quality_log
    UNION ALL SELECT 'dim_machine', machine_key::TEXT FROM dim_machine
    UNION ALL SELECT 'dim_product', product_key::TEXT FROM dim_product
    UNION ALL SELECT 'dim_downtime_reason', reason_key::TEXT FROM dim_downtime_reason
    UNION ALL SELECT 'dim_scrap_reason', scrap_reason_key::TEXT FROM dim_scrap_reason
    UNION ALL SELECT 'log_inbox', entry_id::TEXT FROM log_inbox
    UNION ALL SELECT 'machine_code', machine_code FROM dim_machine
    UNION ALL SELECT 'product_code', product_code FROM dim_product
    UNION ALL SELECT 'reason_code', reason_code FROM dim_downtime_reason
    UNION ALL SELECT 'scrap_reason_code', scrap_reason_code FROM dim_scrap_reason
    UNION ALL
    SELECT 'oee_grain', concat_ws('|', date_key, shift_type, machine_code, product_code)
    FROM ({{named_oee_rows}})
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
