SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, s.start_lon, s.start_lat, s.end_lon, s.end_lat, s.passenger_cnt,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) s JOIN (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f ON s.ride_id = f.ride_id WHERE s.is_start
