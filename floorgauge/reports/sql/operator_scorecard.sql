WITH worked AS (
    SELECT *, avg(oee_pct) OVER (PARTITION BY machine_key) AS usual
    FROM ({{oee_transform}})
    JOIN (SELECT shift_log_id, operator_id FROM shift_log) USING (shift_log_id)
)
SELECT operator_id, count(*) AS fact_rows, count(DISTINCT shift_log_id) AS shifts,
       count(DISTINCT machine_key) AS machines, avg(oee_pct) AS avg_oee, avg(usual) AS expected_oee
FROM worked
WHERE operator_id <> ''
GROUP BY ALL
