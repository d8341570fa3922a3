WITH g AS (SELECT car_id, date_trunc('hour', ts) AS hour, min(ts) AS start_time, count(*) AS length, CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(throttle) AS erraticness FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c GROUP BY car_id, date_trunc('hour', ts))
SELECT *, CASE WHEN round(erraticness, 9) < 2.5 THEN 'calm' WHEN round(erraticness, 9) < 5 THEN 'busy' WHEN erraticness IS NOT NULL THEN 'crazy' END AS label FROM g
