WITH entries AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2026-05-06 00:00:00+00', 1, 2) AS arrival
    FROM ({{entry_statuses}})
),
judged AS (
    SELECT entry.entry_id, entry.log_name, greatest(entry.arrival, shift.arrival) AS complete_in,
           CASE WHEN entry.status != 'loaded' THEN entry.status
                WHEN shift.arrival = 1 AND shift.shift_date = DATE '2026-05-05'
                    THEN if(entry.arrival = 1, 'voided', 'no_shift')
                ELSE 'loaded' END AS status
    FROM entries AS entry
    LEFT JOIN entries AS shift ON shift.entry_id = entry.parent_id
)
SELECT entry_id, log_name, status,
       if(status IN ('loaded', 'voided'), complete_in, NULL) AS delivery,
       (status = 'loaded')::BIGINT AS stored_rows,
       status IN ('invalid', 'no_shift') AS quarantined
FROM judged
