SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE is_start AND ride_id % 1000 <> 0
