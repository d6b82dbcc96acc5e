WITH stops AS (
    SELECT plant_name, machine_code,
           timezone('UTC', start_time) AS since, timezone('UTC', end_time) AS until
    FROM ({{machine_stops}})
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS slot FROM stops
)
SELECT plant_name, isodow(slot)::INT AS day_of_week, hour(slot)::INT AS hour_of_day,
       (sum(epoch_us(least(until, slot + INTERVAL 1 HOUR)) - epoch_us(greatest(since, slot)))
           * 0.000001)::DECIMAL(20, 6) AS stop_sec,
       count(DISTINCT machine_code) AS machines
FROM hours
GROUP BY ALL
