WITH r AS (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts)
SELECT s.ride_id, s.start_time, s.start_lon, s.start_lat, s.end_lon, s.end_lat, s.passenger_cnt, s.taxi_id, s.driver_id FROM r s WHERE s.is_start AND NOT EXISTS (
  SELECT 1 FROM r e WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND epoch_us(e.end_time) - epoch_us(s.start_time) <= 7200000000)
