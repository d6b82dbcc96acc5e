-- The scrap fact with the attributes of its machine and defect.
SELECT machine_code, plant_name, scrap_reason_code, category, date_key // 100 AS month_key,
       scrap_pieces
FROM ({{fact_scrap_event}})
JOIN dim_machine USING (machine_key)
JOIN dim_scrap_reason USING (scrap_reason_key)
