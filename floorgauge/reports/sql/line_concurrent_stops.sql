WITH edges AS (
    SELECT {plant_name: plant_name, workshop_name: workshop_name, line_name: line_name} AS line,
           unnest([episode_start, episode_end]) AS instant, unnest([1, -1]) AS change
    FROM ({{outage_episodes}})
    JOIN dim_machine USING (machine_code)
),
stretches AS (
    SELECT line, instant, lead(instant) OVER timeline AS until,
           sum(sum(change)) OVER timeline AS down
    FROM edges
    GROUP BY line, instant
    WINDOW timeline AS (PARTITION BY line ORDER BY instant)
),
numbered AS (
    SELECT *, count(*) FILTER (down < 2) OVER (PARTITION BY line ORDER BY instant) AS period
    FROM stretches
)
SELECT line.plant_name, line.workshop_name, line.line_name,
       min(instant) AS period_start, max(until) AS period_end, max(down)::INT AS peak_machines
FROM numbered
WHERE down >= 2
GROUP BY line, period
