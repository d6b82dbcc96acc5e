SELECT shift_log_id, product_code,
       max(COLUMNS(['ideal_cycle_time_sec', 'cavities'])),
       sum(total_strokes)::BIGINT AS total_strokes,
       sum(total_strokes::BIGINT * cavities)::BIGINT AS total_pieces
FROM production_log
GROUP BY ALL
