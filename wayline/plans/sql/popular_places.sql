WITH e AS (
  SELECT is_start,
         CASE WHEN is_start THEN start_time ELSE end_time END AS t,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false)),
c AS (SELECT is_start, t, floor((74.05 - abs(lon)) / 0.0014) AS x, floor((41.0 - lat) / 0.00125) AS y FROM e),
w AS (SELECT is_start, x, y, to_timestamp((floor(epoch(t) / 300) - k) * 300) AS s
      FROM c, (SELECT unnest([0, 1, 2]) AS k))
SELECT CAST(-74.05 + 0.0014 * (x + 0.5) AS FLOAT) AS lon, CAST(41.0 - 0.00125 * (y + 0.5) AS FLOAT) AS lat,
       s + INTERVAL 15 MINUTE AS window_end, is_start, count(*) AS n
FROM w GROUP BY x, y, s, is_start HAVING count(*) >= 20
