SELECT *, (epoch_us(end_time) - epoch_us(start_time)) * 0.000001 AS seconds
FROM downtime_events
