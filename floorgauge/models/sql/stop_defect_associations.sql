WITH stops AS (
    SELECT *, count(*) OVER (PARTITION BY reason_code) AS with_reason
    FROM (
        SELECT DISTINCT shift_log_id, reason_code
        FROM downtime_events JOIN dim_downtime_reason ON reason_code = downtime_reason_code
        WHERE end_time > start_time
    )
),
defects AS (
    SELECT *, count(*) OVER (PARTITION BY scrap_reason_code) AS with_defect
    FROM (
        SELECT DISTINCT shift_log_id, scrap_reason_code
        FROM quality_log JOIN dim_scrap_reason USING (scrap_reason_code)
        WHERE scrap_pieces > 0
    )
)
SELECT reason_code, scrap_reason_code, count(*) AS both_shifts,
       both_shifts / max(with_reason) AS confidence,
       confidence / (max(with_defect) / (SELECT count(*) FROM shift_log)) AS lift
FROM stops
JOIN defects USING (shift_log_id)
GROUP BY reason_code, scrap_reason_code
HAVING both_shifts >= 5
