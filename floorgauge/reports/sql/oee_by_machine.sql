SELECT machine_code, machine_name, means.* EXCLUDE (machine_code),
       row_number() OVER (ORDER BY avg_oee DESC, machine_code)::INT AS oee_rank
FROM ({{machine_means}}) AS means
JOIN dim_machine USING (machine_code)
