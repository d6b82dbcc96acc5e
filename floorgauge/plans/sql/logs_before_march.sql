-- WITH clauses for the logs as they stood at the start of March 2026.
cut AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00'),
{{logs_before_cut}}
