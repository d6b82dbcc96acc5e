WITH counts AS (
    SELECT product_code, scrap_pieces,
           coalesce(dim_scrap_reason.scrap_reason_code, 'unclassified') AS defect,
           sum(good_pieces::BIGINT + scrap_pieces) OVER (PARTITION BY product_code) AS inspected
    FROM quality_log
    JOIN dim_product USING (product_code)
    LEFT JOIN dim_scrap_reason USING (scrap_reason_code)
),
defects AS (
    SELECT product_code, defect, sum(scrap_pieces)::BIGINT AS scrap_pieces,
           inspected::BIGINT AS inspected_pieces
    FROM counts GROUP BY ALL
)
SELECT *, scrap_pieces / inspected_pieces AS reject_rate,
       row_number() OVER (PARTITION BY product_code ORDER BY scrap_pieces DESC, defect)::INT
           AS defect_rank
FROM defects
WHERE scrap_pieces > 0
