SELECT plant_name, reason_code, count(*) AS stops,
       sum(downtime_duration_min)::DECIMAL(20, 2) AS minutes,
       minutes::DOUBLE / nullif(sum(minutes) OVER (PARTITION BY plant_name), 0) AS share,
       row_number() OVER (PARTITION BY plant_name ORDER BY minutes DESC, reason_code)::INT
           AS pareto_rank
FROM ({{named_unplanned_stops}})
GROUP BY plant_name, reason_code
