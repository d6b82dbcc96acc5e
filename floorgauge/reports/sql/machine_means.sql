SELECT machine_code, {{mean_columns}} FROM ({{named_oee_rows}}) GROUP BY ALL
