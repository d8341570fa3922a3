SELECT passenger_cnt, avg((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS avg_s, count(*) AS rides
FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE NOT is_start GROUP BY passenger_cnt
