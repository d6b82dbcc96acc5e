-- Each inbox entry once, with its status and the date of its shift.
WITH entries AS (
    SELECT DISTINCT log_inbox.*, violations = 0 AS is_valid
    FROM log_inbox
    JOIN ({{stream_inbox_validation}}) USING (entry_id)
)
SELECT entry.*, shift.entry_id AS parent_id, shift.shift_date AS load_day,
       CASE WHEN NOT entry.is_valid THEN 'invalid'
            WHEN shift.entry_id IS NULL THEN 'no_shift'
            ELSE 'loaded' END AS status
FROM entries AS entry
LEFT JOIN (FROM entries WHERE is_valid AND log_name = 'shift_log') AS shift
    ON shift.entry_id = if(entry.log_name = 'shift_log', entry.entry_id, entry.shift_entry_id)
