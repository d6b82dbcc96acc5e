SELECT shift_log_id, product_code, sum(COLUMNS(['good_pieces', 'scrap_pieces']))::BIGINT
FROM quality_log
GROUP BY ALL
