-- Select items for a group of OEE rows.
count(oee_pct) AS fact_rows, avg(availability_pct) AS avg_availability,
avg(performance_pct) AS avg_performance, avg(quality_pct) AS avg_quality, avg(oee_pct) AS avg_oee
