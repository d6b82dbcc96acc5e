SELECT product_code, machine_code,
       row_number() OVER (PARTITION BY product_code ORDER BY avg(oee_pct) DESC, machine_code)::INT
           AS machine_rank,
       count(*) AS fact_rows, avg(oee_pct) AS avg_oee
FROM ({{named_oee_rows}})
GROUP BY product_code, machine_code
HAVING fact_rows >= 5
QUALIFY machine_rank <= 3
