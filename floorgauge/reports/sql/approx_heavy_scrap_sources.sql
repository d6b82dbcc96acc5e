SELECT product_code, scrap_reason_code, sum(scrap_pieces)::BIGINT AS scrap_estimate,
       (sum(scrap_estimate) OVER ())::BIGINT AS total_scrap
FROM quality_log
WHERE scrap_pieces > 0 AND scrap_reason_code IS NOT NULL
GROUP BY product_code, scrap_reason_code
QUALIFY 500 * scrap_estimate >= total_scrap
