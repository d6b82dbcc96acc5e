WITH stopped AS (
    SELECT shift_log_id,
           sum(epoch_us(end_time) - epoch_us(start_time)) FILTER (is_planned) AS planned,
           sum(epoch_us(end_time) - epoch_us(start_time)) FILTER (NOT is_planned) AS unplanned
    FROM downtime_events
    GROUP BY ALL
),
micros AS (
    SELECT shift_date, machine_key, product_key, shift_type, shift_log_id,
           total_strokes, total_pieces, made.ideal_cycle_time_sec,
           coalesce(good_pieces, 0)::HUGEINT AS good,
           coalesce(scrap_pieces, 0)::HUGEINT AS scrap,
           coalesce(planned, 0) AS planned_stops,
           coalesce(unplanned, 0) AS unplanned_stops,
           epoch_us(shift_end_time) - epoch_us(shift_start_time) - planned_stops AS scheduled,
           greatest(0, scheduled - unplanned_stops) AS operating,
           least(operating, total_pieces * (made.ideal_cycle_time_sec * 1000000)::HUGEINT) AS net
    FROM ({{production_summary}}) AS made
    JOIN shift_log USING (shift_log_id)
    JOIN dim_machine USING (machine_code)
    JOIN dim_product USING (product_code)
    LEFT JOIN ({{quality_summary}}) USING (shift_log_id, product_code)
    LEFT JOIN stopped USING (shift_log_id)
)
-- In whole numbers, (20000 n + d) // (2 d) is n / d in ten-thousandths with ties up.
SELECT strftime(shift_date, '%Y%m%d')::INT AS date_key,
       machine_key, product_key, shift_type, shift_log_id,
       try_cast(round(scheduled * 0.000001, 2) AS DECIMAL(10, 2)) AS planned_production_time_sec,
       try_cast(round(operating * 0.000001, 2) AS DECIMAL(10, 2)) AS operating_time_sec,
       try_cast(round(planned_stops * 0.000001, 2) AS DECIMAL(10, 2)) AS planned_downtime_sec,
       try_cast(round(unplanned_stops * 0.000001, 2) AS DECIMAL(10, 2)) AS unplanned_downtime_sec,
       total_strokes, total_pieces, good::BIGINT AS good_pieces, scrap::BIGINT AS scrap_pieces,
       ideal_cycle_time_sec,
       (if(scheduled > 0, (20000 * operating + scheduled) // (2 * scheduled), 0)
           * 0.0001)::DECIMAL(6, 4) AS availability_pct,
       (if(operating > 0, (20000 * net + operating) // (2 * operating), 0)
           * 0.0001)::DECIMAL(6, 4) AS performance_pct,
       (if(good + scrap > 0, (20000 * good + good + scrap) // (2 * (good + scrap)), 0)
           * 0.0001)::DECIMAL(6, 4) AS quality_pct,
       (if(operating > 0 AND good + scrap > 0,
           (20000 * net * good + scheduled * (good + scrap)) // (2 * scheduled * (good + scrap)), 0)
           * 0.0001)::DECIMAL(6, 4) AS oee_pct
FROM micros
