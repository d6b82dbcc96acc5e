SELECT machine_code, month_key, {{mean_columns}} FROM ({{named_oee_rows}}) GROUP BY ALL
