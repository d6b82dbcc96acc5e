-- Everything but fact_id, which may be any unused number.
WITH first_load AS (WITH {{logs_before_march}} SELECT * FROM ({{accepted_oee_rows}})),
second_load AS (WITH {{logs_without_voids}} SELECT * FROM ({{accepted_oee_rows}}))
SELECT second_load.*
           REPLACE (coalesce(first_load.shift_log_id, second_load.shift_log_id) AS shift_log_id),
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM second_load
LEFT JOIN first_load USING (date_key, machine_key, product_key, shift_type)
UNION ALL
SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00'
FROM first_load
ANTI JOIN second_load USING (date_key, machine_key, product_key, shift_type)
