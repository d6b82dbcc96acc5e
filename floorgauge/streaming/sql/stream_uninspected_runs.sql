SELECT production_log_id, shift_log_id, product_code, created_at
FROM production_log AS run
WHERE created_at IS NOT NULL AND NOT EXISTS (
    FROM quality_log AS inspection
    WHERE inspection.shift_log_id = run.shift_log_id AND inspection.product_code = run.product_code
      AND abs(epoch_us(inspection.created_at) - epoch_us(run.created_at)) <= 86400000000
)
