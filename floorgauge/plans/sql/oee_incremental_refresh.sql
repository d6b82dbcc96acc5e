WITH cut AS (SELECT TIMESTAMPTZ '2026-04-24 00:00:00+00'),
earlier AS (WITH {{logs_before_cut}} SELECT * FROM ({{oee_transform}})),
changed AS (SELECT * FROM ({{oee_transform}}) EXCEPT SELECT * FROM earlier)
SELECT changed.*,
       if(earlier.shift_log_id IS NULL, 'added', 'restated') AS change_type,
       earlier.oee_pct AS previous_oee_pct
FROM changed
LEFT JOIN earlier USING (shift_log_id, product_key)
