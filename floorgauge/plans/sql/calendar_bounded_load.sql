-- The grain holds the date, so loading only some days stores just those days' rows of each fact.
WITH facts (fact_name, date_key, amount) AS (
    SELECT 'fact_oee_summary', date_key, oee_pct::DECIMAL(24, 4) FROM ({{accepted_oee_rows}})
    UNION ALL
    SELECT 'fact_downtime_event', date_key, downtime_duration_min FROM ({{fact_downtime_event}})
    UNION ALL
    SELECT 'fact_scrap_event', date_key, scrap_pieces FROM ({{fact_scrap_event}})
    UNION ALL
    SELECT unnest(['fact_oee_summary', 'fact_downtime_event', 'fact_scrap_event']), NULL, NULL
),
runs (run_number, first_key, calendar_days) AS (
    VALUES (1, 20260201, 181), (2, 20260201, 181), (3, 20251101, 273)
),
seen AS (
    SELECT *,
           date_key BETWEEN 20260201 AND 20260731 AS in_first_run,
           run_number > 1 AND date_key NOT BETWEEN first_key AND 20260731 AS is_outside
    FROM facts, runs
),
judged AS (
    SELECT *, count(*) FILTER (is_outside) OVER (PARTITION BY run_number) = 0 AS published FROM seen
)
SELECT run_number, fact_name, published,
       count(*) FILTER (is_outside) AS outside_rows,
       calendar_days::BIGINT AS calendar_days,
       count(date_key) FILTER (is_stored) AS row_count,
       coalesce(sum(amount) FILTER (is_stored), 0)::DECIMAL(24, 4) AS amount
FROM (SELECT *, in_first_run OR run_number > 1 AND published AS is_stored FROM judged)
GROUP BY ALL
