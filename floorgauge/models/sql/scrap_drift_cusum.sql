WITH RECURSIVE inspected AS (
    SELECT shift_log_id, sum(scrap_pieces) AS scrap, sum(good_pieces) + scrap AS pieces
    FROM quality_log GROUP BY shift_log_id
),
steps AS MATERIALIZED (
    SELECT shift_log_id, machine_code, scrap / pieces AS scrap_rate,
           sum(scrap) OVER machine / sum(pieces) OVER machine AS baseline_rate,
           row_number() OVER (machine ORDER BY shift_start_time, shift_log_id) AS step
    FROM inspected
    JOIN ({{keyed_shifts}}) USING (shift_log_id)
    WHERE pieces > 0
    WINDOW machine AS (PARTITION BY machine_code)
),
walk AS (
    SELECT *, greatest(0, scrap_rate - 1.5 * baseline_rate) AS score FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, greatest(0, if(walk.score > 5 * walk.baseline_rate, 0, walk.score)
                                + (steps.scrap_rate - 1.5 * steps.baseline_rate))
    FROM walk
    JOIN steps ON steps.machine_code = walk.machine_code AND steps.step = walk.step + 1
)
SELECT * EXCLUDE (step) FROM walk WHERE score > 5 * baseline_rate
