WITH verdicts AS (
    SELECT entry_id,
           length(shift_type) > 10 AS shift_type,
           length(COLUMNS(['machine_code', 'operator_id', 'reason_code', 'product_code'])) > 50,
           COLUMNS(['cavities', 'total_strokes', 'good_pieces', 'scrap_pieces'])
               NOT BETWEEN -2147483648 AND 2147483647,
           abs(ideal_cycle_time_sec) > 999999.99 AS ideal_cycle_time_sec
    FROM log_inbox
)
SELECT DISTINCT entry_id, column_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (entry_id)) INTO NAME column_name VALUE too_large)
WHERE too_large
