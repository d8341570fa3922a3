WITH p AS (
  SELECT ride_id, is_start,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r),
g AS (SELECT ride_id, is_start,
              CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN floor((74.05 - abs(lon)) / 0.0014) END AS x,
              CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN floor((41.0 - lat) / 0.00125) END AS y FROM p)
SELECT ride_id, is_start, CAST(x + 250 * y AS INTEGER) AS cell,
       CAST(-74.05 + 0.0014 * (x + 0.5) AS FLOAT) AS cell_lon,
       CAST(41.0 - 0.00125 * (y + 0.5) AS FLOAT) AS cell_lat
FROM g
