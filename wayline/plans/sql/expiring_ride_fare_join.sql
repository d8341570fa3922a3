WITH s AS (SELECT ride_id, taxi_id, start_time FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE is_start),
f AS (SELECT ride_id, taxi_id, start_time, total_fare FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f)
SELECT coalesce(s.ride_id, f.ride_id) AS ride_id,
       CASE WHEN s.ride_id IS NOT NULL AND f.ride_id IS NOT NULL THEN 'matched'
            WHEN s.ride_id IS NOT NULL THEN 'unmatched_ride' ELSE 'unmatched_fare' END AS status,
       coalesce(s.taxi_id, f.taxi_id) AS taxi_id, s.start_time AS ride_time, f.start_time AS fare_time, f.total_fare
FROM s FULL OUTER JOIN f ON s.ride_id = f.ride_id AND abs(epoch_us(s.start_time) - epoch_us(f.start_time)) <= 60000000
