WITH suggestions AS (FROM ({{unknown_code_audit}}) WHERE suggested_code IS NOT NULL),
given (log_name, row_id, old_shift, old_code, old_defect, content) AS (
    SELECT 'shift_log', shift_log_id, shift_log_id, machine_code, NULL::VARCHAR,
           [shift_date::VARCHAR, shift_type]
    FROM shift_log
    UNION ALL
    SELECT 'downtime_events', downtime_event_id, shift_log_id, downtime_reason_code, NULL,
           [start_time::VARCHAR, end_time::VARCHAR, is_planned::VARCHAR, remarks]
    FROM downtime_events
    UNION ALL
    SELECT 'production_log', production_log_id, shift_log_id, product_code, NULL,
           [start_time::VARCHAR, end_time::VARCHAR, ideal_cycle_time_sec::VARCHAR,
            cavities::VARCHAR, total_strokes::VARCHAR]
    FROM production_log
    UNION ALL
    SELECT 'quality_log', quality_log_id, shift_log_id, product_code, scrap_reason_code,
           [good_pieces::VARCHAR, scrap_pieces::VARCHAR]
    FROM quality_log
),
coded AS (
    SELECT given.*,
           old_shift IN (SELECT shift_log_id FROM shift_voids) AS is_voided,
           coalesce(main.suggested_code, old_code) AS new_code,
           coalesce(defect.suggested_code, old_defect) AS new_defect
    FROM given
    LEFT JOIN suggestions AS main ON main.log_name = given.log_name
        AND main.column_name != 'scrap_reason_code' AND main.code = old_code
    LEFT JOIN suggestions AS defect
        ON defect.column_name = 'scrap_reason_code' AND defect.code = old_defect
),
merged AS (
    SELECT old_shift, min(row_id) OVER (PARTITION BY new_code, content) AS new_shift
    FROM coded
    WHERE log_name = 'shift_log' AND NOT is_voided
),
judged AS (
    SELECT *,
           min(row_id) OVER (PARTITION BY log_name, new_shift, new_code, new_defect, content)
               AS first_id,
           CASE WHEN is_voided THEN 'voided'
                WHEN row_id != first_id THEN 'duplicate'
                WHEN new_shift != old_shift OR new_code != old_code OR new_defect != old_defect
                    THEN 'corrected' END AS action
    FROM coded LEFT JOIN merged USING (old_shift)
)
SELECT log_name, row_id, action,
       if(action = 'duplicate', first_id, NULL) AS kept_id,
       if(action = 'corrected', new_shift, NULL) AS shift_log_id,
       if(action = 'corrected', new_code, NULL) AS code,
       if(action = 'corrected', new_defect, NULL) AS scrap_reason_code
FROM judged
WHERE action IS NOT NULL
