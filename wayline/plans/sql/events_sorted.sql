WITH w AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark
           FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c)
SELECT row_number() OVER (ORDER BY ts, id) AS seq, id, car_id, ts
FROM w WHERE NOT coalesce(ts <= watermark, false)
