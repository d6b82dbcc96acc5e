SELECT DISTINCT machine_code, shift_date,
       count(*) OVER one_day AS fact_rows,
       avg(oee_pct) OVER one_day AS day_oee,
       avg(oee_pct) OVER (history RANGE INTERVAL 6 DAY PRECEDING) AS oee_7d,
       avg(oee_pct) OVER (history RANGE INTERVAL 27 DAY PRECEDING) AS oee_28d
FROM ({{named_oee_rows}})
WINDOW one_day AS (PARTITION BY machine_code, shift_date),
       history AS (PARTITION BY machine_code ORDER BY shift_date)
