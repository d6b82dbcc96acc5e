SELECT {{mean_columns}} FROM ({{oee_transform}})
