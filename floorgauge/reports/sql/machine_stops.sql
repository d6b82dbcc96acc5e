-- The unplanned stops of known machines that took any time.
SELECT * FROM ({{timed_stops}})
JOIN ({{keyed_shifts}}) USING (shift_log_id)
WHERE NOT is_planned AND seconds > 0
