SELECT fact_name, date_key, count(*) AS row_count, sum(amount)::DECIMAL(24, 4) AS amount
FROM (
    SELECT 'fact_oee_summary' AS fact_name, date_key, oee_pct::DECIMAL(18, 4) AS amount
    FROM ({{accepted_oee_rows}})
    UNION ALL
    SELECT 'fact_downtime_event', date_key, downtime_duration_min FROM ({{fact_downtime_event}})
    UNION ALL
    SELECT 'fact_scrap_event', date_key, scrap_pieces FROM ({{fact_scrap_event}})
)
GROUP BY ALL
