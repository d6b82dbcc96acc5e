WITH amounts (measure, machine_code, code, amount) AS (
    SELECT 'downtime', machine_code, reason_code, downtime_duration_min
    FROM ({{named_unplanned_stops}})
    UNION ALL
    SELECT 'scrap', machine_code, scrap_reason_code, scrap_pieces FROM ({{named_scrap}})
),
causes AS (
    SELECT measure, machine_code, code, sum(amount) AS amount
    FROM amounts GROUP BY measure, code, ROLLUP (machine_code)
)
SELECT measure, machine_code,
       list(code ORDER BY amount DESC, code)[1] AS first_code,
       list(code ORDER BY amount DESC, code)[2] AS second_code,
       list_sum(list(amount ORDER BY amount DESC)[1:2])::DOUBLE / nullif(sum(amount), 0)
           AS top_share
FROM causes
GROUP BY ALL
