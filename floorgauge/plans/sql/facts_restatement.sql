WITH reasons AS ({{dim_reasons_seed}}),
earlier AS ({{fact_rows_by_code}}),
later AS (
    WITH {{logs_without_voids}},
    dim_machine AS (SELECT * REPLACE (machine_code AS machine_key) FROM ({{dim_machine_seed}})),
    dim_product AS (SELECT * REPLACE (product_code AS product_key) FROM ({{dim_product_seed}})),
    dim_downtime_reason AS (
        SELECT code AS reason_code FROM reasons WHERE dim_name = 'downtime_reason'
    ),
    dim_scrap_reason AS (
        SELECT code AS scrap_reason_code FROM reasons WHERE dim_name = 'scrap_reason'
    )
    FROM ({{fact_rows_by_code}})
)
SELECT fact_name, machine_code, month_key,
       count(*) FILTER (earlier.amount IS NULL) AS rows_added,
       count(*) FILTER (later.amount IS NULL) AS rows_removed,
       count(later.amount) AS row_count,
       coalesce(sum(later.amount), 0)::DECIMAL(24, 4) AS amount
FROM earlier
FULL JOIN later USING (fact_name, machine_code, month_key, origin)
GROUP BY ALL
