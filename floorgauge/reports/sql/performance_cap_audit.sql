SELECT product_code, count(*) AS fact_rows,
       count(*) FILTER (total_pieces * ideal_cycle_time_sec > operating_time_sec) AS capped_rows,
       count(*) FILTER (ideal_cycle_time_sec <> standard_cycle_sec) AS off_standard_rows,
       avg((total_pieces * ideal_cycle_time_sec)::DOUBLE / operating_time_sec) AS avg_piece_ratio,
       avg((total_strokes * ideal_cycle_time_sec)::DOUBLE / operating_time_sec) AS avg_stroke_ratio
FROM ({{named_oee_rows}})
WHERE operating_time_sec > 0
GROUP BY ALL
