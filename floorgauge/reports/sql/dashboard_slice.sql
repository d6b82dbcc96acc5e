WITH shift_log AS (
    FROM shift_log
    WHERE shift_date BETWEEN '2026-02-01' AND '2026-03-31'
      AND machine_code IN (SELECT machine_code FROM machine_tiers WHERE tier = 'watch')
),
oee AS ({{named_oee_rows}}),
ratios AS (
    SELECT unnest(['card', 'card', 'card', 'card', 'trend', 'machine']) AS visual,
           unnest(['availability', 'performance', 'quality', 'oee',
                   strftime(shift_date, '%m-%Y'), machine_code]) AS label,
           unnest([availability_pct, performance_pct, quality_pct, oee_pct,
                   oee_pct, oee_pct]) AS ratio
    FROM oee
)
SELECT visual, label, avg(ratio) AS value FROM ratios GROUP BY ALL
UNION ALL
SELECT 'downtime', category, sum(downtime_duration_min)::DOUBLE
FROM ({{named_unplanned_stops}}) GROUP BY category
UNION ALL
SELECT 'scrap', scrap_reason_code, sum(scrap_pieces)::DOUBLE
FROM ({{named_scrap}}) GROUP BY scrap_reason_code
