SELECT ride_id, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS duration_ms,
       (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes
FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE NOT is_start
