SELECT *,
       CASE WHEN made.shift_log_id IS NULL THEN 'no_production'
            WHEN inspected.shift_log_id IS NULL THEN 'uninspected'
            WHEN good_pieces + scrap_pieces = total_pieces THEN 'match'
            ELSE 'mismatch' END AS status
FROM ({{production_summary}}) AS made
FULL JOIN ({{quality_summary}}) AS inspected USING (shift_log_id, product_code)
