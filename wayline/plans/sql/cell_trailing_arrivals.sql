WITH e AS (
  SELECT end_time AS t FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r
  WHERE NOT is_start
    AND floor((74.05 - abs(CAST(end_lon AS DOUBLE))) / 0.0014) + 250 * floor((41.0 - CAST(end_lat AS DOUBLE)) / 0.00125) = 50801)
SELECT '50801' AS cell, a.t AS event_time,
       (SELECT count(*) FROM e b WHERE b.t BETWEEN a.t - INTERVAL 10 MINUTE AND a.t) AS n
FROM e a
