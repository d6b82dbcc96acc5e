-- New keys may be any unused numbers above the old ones; this is one choice.
WITH offers AS (
    SELECT DISTINCT ON (code) * FROM master_inbox
    WHERE dim_name = 'product' AND length(code) <= 50 AND length(display_name) <= 100
      AND length(coalesce(category, '')) <= 50 AND length(coalesce(customer_name, '')) <= 50
      AND ideal_cycle_time_sec IS NOT NULL
      AND code NOT IN (SELECT product_code FROM dim_product)
    ORDER BY entry_id
)
SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY code),
       code, display_name, category, customer_name, coalesce(default_cavities, 1),
       ideal_cycle_time_sec, true
FROM offers
