-- New rows have a null key here, as theirs may be any unused number above the old ones.
WITH known (dim_name, reason_key, code, display_name, category, is_planned) AS (
    SELECT 'downtime_reason', * FROM dim_downtime_reason
    UNION ALL
    SELECT 'scrap_reason', *, NULL FROM dim_scrap_reason
),
offers AS (
    SELECT DISTINCT ON (dim_name, code) * FROM master_inbox
    ANTI JOIN known USING (dim_name, code)
    WHERE (dim_name = 'scrap_reason' OR dim_name = 'downtime_reason' AND is_planned IS NOT NULL)
      AND length(code) <= 50 AND length(display_name) <= 100 AND length(category) <= 50
    ORDER BY entry_id
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT dim_name, NULL, code, display_name, category,
       if(dim_name = 'downtime_reason', is_planned, NULL), true
FROM offers
