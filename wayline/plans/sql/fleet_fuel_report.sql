WITH r AS (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts),
h AS (SELECT *, (epoch_us(lead(ts) OVER (PARTITION BY car_id ORDER BY ts, id)) - epoch_us(ts)) / 1e6 AS held FROM r),
d AS (SELECT car_id, CAST(ts AS DATE) AS day, CAST(consumption AS DOUBLE) AS rate,
             CASE WHEN held <= 15 THEN coalesce(CAST(speed AS DOUBLE), 0) * held / 3600 ELSE 0 END AS km FROM h)
SELECT car_id, day, count(*) AS readings, sum(km) AS km, sum(km * rate / 100) AS litres,
       CASE WHEN sum(km) <> 0 THEN 100 * sum(km * rate / 100) / sum(km) END AS l_per_100km
FROM d GROUP BY car_id, day
