WITH top_reasons AS (
    SELECT machine_code, reason_code AS top_reason_code,
           sum(downtime_duration_min)::DECIMAL(20, 2) AS top_reason_minutes
    FROM ({{named_unplanned_stops}})
    GROUP BY machine_code, reason_code
    QUALIFY row_number() OVER (
        PARTITION BY machine_code ORDER BY top_reason_minutes DESC, reason_code) = 1
)
SELECT machine_code, avg_oee, greatest(0, 0.85 - avg_oee) AS shortfall,
       row_number() OVER (ORDER BY avg_oee, machine_code)::INT AS priority,
       top_reason_code, top_reason_minutes
FROM ({{machine_means}})
LEFT JOIN top_reasons USING (machine_code)
