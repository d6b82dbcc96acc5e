SELECT 1 AS refresh_number, * FROM ({{event_fact_totals}})
UNION ALL
(WITH {{logs_without_voids}} SELECT 2, * FROM ({{event_fact_totals}}))
