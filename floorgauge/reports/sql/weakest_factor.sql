SELECT *,
       CASE WHEN avg_availability <= least(avg_performance, avg_quality) THEN 'availability'
            WHEN avg_performance <= avg_quality THEN 'performance'
            ELSE 'quality' END AS weakest_factor
FROM ({{machine_means}})
