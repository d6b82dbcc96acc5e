WITH faults AS (
    SELECT entry_id FROM ({{check_not_null}})
    UNION ALL SELECT entry_id FROM ({{check_row_rules}})
    UNION ALL SELECT entry_id FROM ({{check_type_bounds}})
)
SELECT entry_id, log_name, count(faults.entry_id)::INT AS violations,
       if(violations = 0, 'accepted', 'quarantine') AS destination
FROM (SELECT DISTINCT entry_id, log_name FROM log_inbox)
LEFT JOIN faults USING (entry_id)
GROUP BY entry_id, log_name
