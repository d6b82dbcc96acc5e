SELECT 'fact_downtime_event' AS fact_name, count(*) AS row_count,
       coalesce(sum(downtime_duration_min), 0)::DECIMAL(24, 4) AS amount
FROM ({{fact_downtime_event}})
UNION ALL
SELECT 'fact_scrap_event', count(*), coalesce(sum(scrap_pieces), 0)::DECIMAL(24, 4)
FROM ({{fact_scrap_event}})
