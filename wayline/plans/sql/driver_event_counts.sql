SELECT driver_id, count(*) AS n FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r GROUP BY driver_id
