-- Everything but the two ids, which may be any unused numbers above the old ones.
WITH entries AS (
    SELECT *, if(status = 'loaded', log_name, NULL) AS stored FROM ({{entry_statuses}})
)
SELECT entry_id, log_name, status,
       if(stored = 'production_log', coalesce(cavities, 1), NULL)::INT AS cavities,
       if(stored = 'production_log', coalesce(total_strokes, 0), NULL)::INT AS total_strokes,
       if(stored = 'quality_log', coalesce(good_pieces, 0), NULL)::INT AS good_pieces,
       if(stored = 'quality_log', coalesce(scrap_pieces, 0), NULL)::INT AS scrap_pieces
FROM entries
