WITH r AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c WHERE speed IS NOT NULL),
o AS (SELECT *, sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY car_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stops_before,
             sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id) AS stops_total FROM r),
g AS (SELECT car_id, min(ts) AS start_time, count(*) AS length, CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(throttle) AS erraticness FROM o WHERE speed <> 0 AND stops_before < stops_total GROUP BY car_id, stops_before)
SELECT *, CASE WHEN round(erraticness, 9) < 2.5 THEN 'calm' WHEN round(erraticness, 9) < 5 THEN 'busy' WHEN erraticness IS NOT NULL THEN 'crazy' END AS label FROM g
