WITH w AS (SELECT *, date_trunc('second', ts) AS s, max(ts) OVER (ORDER BY arrival_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c)
SELECT s AS window_start, car_id, count(*) AS n FROM w
WHERE NOT coalesce(s + INTERVAL 999999 MICROSECOND <= watermark, false)
GROUP BY s, car_id
