SELECT plant_name, month_key, machine_code, {{mean_columns}},
       coalesce(sum(downtime_duration_min), 0)::DECIMAL(20, 2) AS unplanned_minutes,
       coalesce(sum(scrap_pieces), 0)::BIGINT AS scrap_pieces
FROM (
    SELECT * EXCLUDE (scrap_pieces) FROM ({{named_oee_rows}})
    UNION ALL BY NAME
    FROM ({{named_unplanned_stops}})
    UNION ALL BY NAME
    FROM ({{named_scrap}})
)
GROUP BY CUBE (plant_name, month_key, machine_code)
HAVING count(*) > 0
