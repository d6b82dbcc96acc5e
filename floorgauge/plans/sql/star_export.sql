SELECT shift_log_id, product_code, full_date, month_year, week_of_year, is_weekend, shift_type,
       machine_code, machine_name, line_name, workshop_name, plant_name,
       product_name, category, customer_name,
       total_pieces, availability_pct, performance_pct, quality_pct, oee_pct
FROM ({{named_oee_rows}})
JOIN ({{dim_date_build}}) USING (date_key)
