WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY car_id ORDER BY ts, id) AS prev FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 15 SECOND THEN 1 ELSE 0 END)
                  OVER (PARTITION BY car_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
g AS (SELECT car_id, min(ts) AS start_time, count(*) AS length, CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(throttle) AS erraticness FROM s GROUP BY car_id, sid)
SELECT *, CASE WHEN round(erraticness, 9) < 2.5 THEN 'calm' WHEN round(erraticness, 9) < 5 THEN 'busy' WHEN erraticness IS NOT NULL THEN 'crazy' END AS label FROM g
