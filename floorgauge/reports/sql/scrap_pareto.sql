WITH levels AS (
    SELECT unnest(['reason', 'category']) AS level,
           unnest([scrap_reason_code, category]) AS cause, scrap_pieces
    FROM ({{named_scrap}})
),
causes AS (SELECT level, cause, sum(scrap_pieces)::BIGINT AS scrap_pieces FROM levels GROUP BY ALL)
SELECT *, scrap_pieces / sum(scrap_pieces) OVER whole AS share,
       sum(scrap_pieces) OVER ranked / sum(scrap_pieces) OVER whole AS running_share,
       (row_number() OVER ranked)::INT AS pareto_rank
FROM causes
WINDOW whole AS (PARTITION BY level),
       ranked AS (PARTITION BY level ORDER BY scrap_pieces DESC, cause)
