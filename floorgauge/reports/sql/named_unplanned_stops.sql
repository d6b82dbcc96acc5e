-- The unplanned rows of the downtime fact with the attributes of their machine and reason.
SELECT machine_code, plant_name, reason_code, category, date_key // 100 AS month_key,
       downtime_duration_min
FROM ({{fact_downtime_event}}) AS stop
JOIN dim_machine USING (machine_key)
JOIN dim_downtime_reason USING (reason_key)
WHERE NOT stop.is_planned
