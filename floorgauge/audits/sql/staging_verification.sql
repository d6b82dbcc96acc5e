UNPIVOT (
    SELECT (SELECT count(*) FROM shift_log) AS shift_log,
           (SELECT count(*) FROM downtime_events) AS downtime_events,
           (SELECT count(*) FROM production_log) AS production_log,
           (SELECT count(*) FROM quality_log) AS quality_log,
           (SELECT count(*) FROM quality_log
            ANTI JOIN production_log USING (shift_log_id, product_code)) AS orphan_quality_rows
) ON COLUMNS(*) INTO NAME check_name VALUE row_count
