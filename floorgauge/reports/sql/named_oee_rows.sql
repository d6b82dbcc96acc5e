-- The OEE rows with the attributes of their machine and product.
SELECT oee.*, dim_machine.* EXCLUDE (machine_key),
       product_code, product_name, category, customer_name,
       dim_product.ideal_cycle_time_sec AS standard_cycle_sec,
       strptime(date_key::TEXT, '%Y%m%d')::DATE AS shift_date, date_key // 100 AS month_key
FROM ({{oee_transform}}) AS oee
JOIN dim_machine USING (machine_key)
JOIN dim_product USING (product_key)
