WITH hours AS (
    SELECT product_code,
           timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start,
           sum(good_pieces::BIGINT + scrap_pieces)::BIGINT AS inspected_pieces,
           sum(scrap_pieces)::BIGINT AS scrap_pieces
    FROM quality_log
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, scrap_pieces / inspected_pieces AS scrap_rate
FROM hours
WHERE inspected_pieces >= 200 AND 20 * scrap_pieces > inspected_pieces
