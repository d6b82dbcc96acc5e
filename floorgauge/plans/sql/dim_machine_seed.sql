-- New keys may be any unused numbers above the old ones; this is one choice.
WITH offers AS (
    SELECT DISTINCT ON (code) * FROM master_inbox
    WHERE dim_name = 'machine' AND length(code) <= 50 AND length(display_name) <= 100
      AND length(line_name) <= 50 AND length(workshop_name) <= 50
      AND length(coalesce(plant_name, '')) <= 50
      AND code NOT IN (SELECT machine_code FROM dim_machine)
    ORDER BY entry_id
)
SELECT *, false AS is_new FROM dim_machine
UNION ALL
SELECT (SELECT coalesce(max(machine_key), 0) FROM dim_machine) + row_number() OVER (ORDER BY code),
       code, display_name, line_name, workshop_name, coalesce(plant_name, 'Main plant'), true, true
FROM offers
