SELECT * FROM ({{machine_stops}})
WHERE downtime_reason_code IN (
    SELECT reason_code FROM dim_downtime_reason WHERE category = 'Breakdown')
