SELECT shift_type, {{mean_columns}} FROM ({{oee_transform}}) GROUP BY ALL
