WITH t AS (
  SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
         CAST(sum(CAST(tip AS DECIMAL(38, 24))) AS DOUBLE) AS tips
  FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f GROUP BY 1, 2)
SELECT window_end, driver_id, tips FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rn FROM t)
WHERE rn = 1
