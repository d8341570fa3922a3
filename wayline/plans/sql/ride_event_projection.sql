SELECT ride_id, is_start, taxi_id,
       CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
       CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
       CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r
