WITH made AS (
    SELECT shift_log_id, sum(ideal_cycle_time_sec::DOUBLE * total_strokes * cavities) AS ideal
    FROM production_log GROUP BY ALL
),
inspected AS (
    SELECT shift_log_id, sum(good_pieces) / nullif(sum(good_pieces) + sum(scrap_pieces), 0) AS yield
    FROM quality_log GROUP BY ALL
),
steps AS (
    SELECT shifts.machine_code, month_key, shift_duration_sec AS whole,
           least(planned_dt_sec, whole) AS planned,
           least(unplanned_dt_sec, whole - planned) AS unplanned,
           whole - planned - unplanned AS operating,
           least(coalesce(ideal, 0), operating) AS net,
           net * coalesce(yield, 0) AS productive
    FROM ({{keyed_shifts}}) AS shifts
    JOIN ({{shift_time_audit}}) USING (shift_log_id)
    LEFT JOIN made USING (shift_log_id)
    LEFT JOIN inspected USING (shift_log_id)
)
SELECT machine_code, month_key, sum(whole)::DOUBLE AS shift_sec,
       sum(planned)::DOUBLE AS planned_stop_sec, sum(unplanned)::DOUBLE AS availability_loss_sec,
       sum(operating - net) AS performance_loss_sec, sum(net - productive) AS quality_loss_sec,
       sum(productive) AS productive_sec,
       productive_sec / nullif(sum(whole - planned), 0) AS weighted_oee
FROM steps
GROUP BY machine_code, month_key
