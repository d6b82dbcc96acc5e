WITH latest AS (
    SELECT DISTINCT ON (machine_code) machine_code, tier AS rating
    FROM machine_tiers WHERE tier IS NOT NULL
    ORDER BY assigned_on DESC NULLS LAST, tier
),
tiers AS (
    SELECT coalesce(rating, 'unrated') AS tier, count(DISTINCT machine_code) AS machines,
           {{mean_columns}}
    FROM ({{named_oee_rows}})
    LEFT JOIN latest USING (machine_code)
    GROUP BY ALL
)
SELECT *, (SELECT max(avg_oee) FROM ({{machine_means}})) - avg_oee AS gap_to_best FROM tiers
