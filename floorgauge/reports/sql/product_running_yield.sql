SELECT quality_log_id, product_code,
       (sum(good_pieces) OVER so_far)::BIGINT AS running_good,
       (sum(scrap_pieces) OVER so_far)::BIGINT AS running_scrap,
       running_good / nullif(running_good + running_scrap, 0) AS running_yield
FROM quality_log
JOIN shift_log USING (shift_log_id)
WINDOW so_far AS (PARTITION BY product_code ORDER BY shift_start_time, quality_log_id)
