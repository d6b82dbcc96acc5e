SELECT product_code, product_name, category, {{mean_columns}} FROM ({{named_oee_rows}}) GROUP BY ALL
