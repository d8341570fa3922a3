WITH w AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark FROM (SELECT DISTINCT ON (id) * FROM car_readings ORDER BY id, arrival_ts) c)
SELECT date_trunc('second', arrival_ts) AS window_start, count(*) AS n FROM w WHERE ts <= watermark GROUP BY 1
