-- WITH clauses that hide the log rows not stored before the moment in the table cut.
shift_log AS (FROM shift_log WHERE created_at < (FROM cut)),
downtime_events AS (FROM downtime_events WHERE created_at < (FROM cut)),
production_log AS (FROM production_log WHERE created_at < (FROM cut)),
quality_log AS (FROM quality_log WHERE created_at < (FROM cut))
