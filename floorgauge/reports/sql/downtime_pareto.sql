WITH levels AS (
    SELECT unnest(['reason', 'category']) AS level, unnest([reason_code, category]) AS cause, *
    FROM ({{named_unplanned_stops}})
),
causes AS (
    SELECT level, cause, count(*) AS stops, sum(downtime_duration_min)::DECIMAL(20, 2) AS minutes
    FROM levels GROUP BY ALL
)
SELECT *, minutes::DOUBLE / nullif(sum(minutes) OVER whole, 0) AS share,
       (sum(minutes) OVER ranked)::DOUBLE / nullif(sum(minutes) OVER whole, 0) AS running_share,
       (row_number() OVER ranked)::INT AS pareto_rank
FROM causes
WINDOW whole AS (PARTITION BY level), ranked AS (PARTITION BY level ORDER BY minutes DESC, cause)
