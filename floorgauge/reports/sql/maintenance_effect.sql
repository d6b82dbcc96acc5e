WITH sides AS (
    SELECT machine_code, if(date_key < 20260301, oee_pct, NULL) AS earlier,
           if(date_key < 20260301, NULL, oee_pct) AS later
    FROM ({{named_oee_rows}})
)
SELECT machine_code, count(earlier) AS rows_before, count(later) AS rows_after,
       avg(earlier) AS oee_before, avg(later) AS oee_after,
       sqrt(var_samp(earlier) / rows_before + var_samp(later) / rows_after) AS std_error,
       CASE WHEN std_error IS NULL THEN 'unknown'
            WHEN abs(oee_after - oee_before) <= 2 * std_error THEN 'unchanged'
            WHEN oee_after > oee_before THEN 'better'
            ELSE 'worse' END AS verdict
FROM sides
GROUP BY machine_code
