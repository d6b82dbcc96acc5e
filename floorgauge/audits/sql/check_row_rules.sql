WITH verdicts AS (
    SELECT entry_id, unnest([
        {rule_name: 'known_log', broken: log_name NOT IN
            ('shift_log', 'downtime_events', 'production_log', 'quality_log')},
        {rule_name: 'shift_time', broken: log_name = 'shift_log' AND end_time <= start_time},
        {rule_name: 'shift_type', broken: log_name = 'shift_log'
            AND shift_type NOT IN ('SHIFT_1', 'SHIFT_2', 'SHIFT_3')},
        {rule_name: 'downtime_time', broken: log_name = 'downtime_events'
            AND end_time < start_time},
        {rule_name: 'production_time', broken: log_name = 'production_log'
            AND end_time < start_time},
        {rule_name: 'strokes', broken: log_name = 'production_log' AND total_strokes < 0},
        {rule_name: 'cavities', broken: log_name = 'production_log' AND cavities <= 0},
        {rule_name: 'cycle_time', broken: log_name = 'production_log'
            AND ideal_cycle_time_sec <= 0},
        {rule_name: 'good_pieces', broken: log_name = 'quality_log' AND good_pieces < 0},
        {rule_name: 'scrap_pieces', broken: log_name = 'quality_log' AND scrap_pieces < 0}
    ], recursive := true)
    FROM log_inbox
)
SELECT DISTINCT entry_id, rule_name FROM verdicts WHERE broken
