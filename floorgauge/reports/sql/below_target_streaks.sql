WITH days AS (
    SELECT machine_code, shift_date, count(*) AS fact_rows, sum(oee_pct) AS total,
           total < 0.85 * fact_rows AS weak
    FROM ({{named_oee_rows}})
    GROUP BY machine_code, shift_date
),
numbered AS (
    SELECT *, max(shift_date) OVER (PARTITION BY machine_code) AS last_working_day,
           row_number() OVER (PARTITION BY machine_code ORDER BY shift_date)
               - row_number() OVER (PARTITION BY machine_code, weak ORDER BY shift_date) AS streak
    FROM days
)
SELECT machine_code, min(shift_date) AS first_date, max(shift_date) AS last_date,
       count(*)::INT AS working_days, sum(total)::DOUBLE / sum(fact_rows) AS avg_oee,
       last_date = max(last_working_day) AS is_open
FROM numbered
WHERE weak
GROUP BY machine_code, streak
HAVING working_days >= 3
