WITH r AS (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts),
e AS (SELECT * FROM r WHERE NOT is_start),
st AS (SELECT DISTINCT ride_id FROM r WHERE is_start)
SELECT e.ride_id, e.taxi_id, e.driver_id, e.passenger_cnt, e.start_time, e.end_time,
       CAST(trunc((epoch_us(e.end_time) - epoch_us(e.start_time)) / 1000000.0) AS BIGINT) AS duration_s,
       110.25 * sqrt(pow(CAST(e.start_lat AS DOUBLE) - CAST(e.end_lat AS DOUBLE), 2)
             + pow((CAST(e.start_lon AS DOUBLE) - CAST(e.end_lon AS DOUBLE)) * cos(CAST(e.end_lat AS DOUBLE)), 2)) AS km,
       st.ride_id IS NOT NULL AS has_start, f.tip, f.total_fare
FROM e LEFT JOIN st ON e.ride_id = st.ride_id LEFT JOIN (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f ON e.ride_id = f.ride_id
