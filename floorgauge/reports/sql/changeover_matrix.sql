WITH neighbours AS (
    SELECT machine_code, product_code AS from_product, lead(product_code) OVER runs AS to_product,
           greatest(0, epoch_us(lead(start_time) OVER runs) - epoch_us(end_time)) / 60000000 AS gap
    FROM production_log
    JOIN ({{keyed_shifts}}) USING (shift_log_id)
    SEMI JOIN dim_product USING (product_code)
    WINDOW runs AS (PARTITION BY machine_code ORDER BY start_time, production_log_id)
)
SELECT from_product, to_product, count(*) AS changeovers,
       count(DISTINCT machine_code) AS machines, median(gap) AS median_gap_min
FROM neighbours
WHERE from_product <> to_product
GROUP BY ALL
