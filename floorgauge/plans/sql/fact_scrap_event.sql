SELECT date_key, machine_key, product_key, scrap_reason_key, shift_type, scrap_pieces
FROM quality_log
JOIN ({{keyed_shifts}}) USING (shift_log_id)
JOIN dim_product USING (product_code)
JOIN dim_scrap_reason USING (scrap_reason_code)
WHERE scrap_pieces > 0
