WITH made AS (
    SELECT shift_log_id, list(DISTINCT product_code) AS products FROM production_log GROUP BY ALL
)
SELECT quality_log_id, shift_log_id, product_code, good_pieces, scrap_pieces,
       if(len(products) = 1, products[1], NULL) AS suggested_product
FROM quality_log
LEFT JOIN made USING (shift_log_id)
WHERE list_contains(products, product_code) IS NOT TRUE
