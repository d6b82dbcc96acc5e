WITH members AS (
    SELECT unnest(['all', 'machine', 'shift', 'product']) AS scope,
           unnest(['all', machine_code, shift_type, product_code]) AS member,
           month_key, strftime(shift_date, '%m-%Y') AS month_year, oee_pct
    FROM ({{named_oee_rows}})
),
months AS (
    SELECT * EXCLUDE (oee_pct), count(*) AS fact_rows, avg(oee_pct) AS avg_oee
    FROM members GROUP BY ALL
)
SELECT *, avg_oee - arg_min(avg_oee, month_key) OVER (PARTITION BY scope, member)
              AS change_since_first
FROM months
