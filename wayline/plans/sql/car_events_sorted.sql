WITH w AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, id) AS seq, id, ts, speed, throttle
FROM w WHERE NOT coalesce(ts <= watermark, false)
