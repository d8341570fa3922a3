SELECT taxi_id, ride_id, is_start, event_time, start_time, end_time, end_lon, end_lat, driver_id FROM (
  SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
         row_number() OVER (PARTITION BY taxi_id ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END DESC,
                            is_start ASC, ride_id ASC) AS rn
  FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r)
WHERE rn = 1
