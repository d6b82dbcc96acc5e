SELECT CASE WHEN workshop_name IS NULL THEN 'plant'
            WHEN line_name IS NULL THEN 'workshop'
            WHEN machine_code IS NULL THEN 'line'
            ELSE 'machine' END AS level,
       plant_name, workshop_name, line_name, machine_code, {{mean_columns}}
FROM ({{named_oee_rows}})
GROUP BY plant_name, ROLLUP (workshop_name, line_name, machine_code)
