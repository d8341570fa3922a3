SELECT date_trunc('hour', CASE WHEN is_start THEN start_time ELSE end_time END) AS window_start, is_start, count(*) AS n
FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r GROUP BY 1, 2
