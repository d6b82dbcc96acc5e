WITH sizes (table_name, old, new) AS (
    SELECT 'dim_date', 0, count(*) FROM ({{dim_date_build}})
    UNION ALL
    SELECT 'dim_machine', count(*) FILTER (NOT is_new), count(*) FROM ({{dim_machine_seed}})
    UNION ALL
    SELECT 'dim_product', count(*) FILTER (NOT is_new), count(*) FROM ({{dim_product_seed}})
    UNION ALL
    SELECT 'dim_downtime_reason', count(*) FILTER (NOT is_new), count(*)
    FROM ({{dim_reasons_seed}}) WHERE dim_name = 'downtime_reason'
    UNION ALL
    SELECT 'dim_scrap_reason', count(*) FILTER (NOT is_new), count(*)
    FROM ({{dim_reasons_seed}}) WHERE dim_name = 'scrap_reason'
)
SELECT 1 AS run_number, table_name,
       old AS rows_before, new - old AS rows_inserted, new AS rows_after
FROM sizes
UNION ALL
SELECT 2, table_name, new, 0, new FROM sizes
