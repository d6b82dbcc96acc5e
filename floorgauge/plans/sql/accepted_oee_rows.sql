SELECT * FROM ({{oee_transform}})
QUALIFY count(*) OVER (PARTITION BY date_key, machine_key, product_key, shift_type) = 1
