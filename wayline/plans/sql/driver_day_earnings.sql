SELECT CAST(f.start_time AS DATE) AS day, f.driver_id, count(*) AS rides,
       CAST(sum(CAST(f.total_fare AS DECIMAL(38, 24))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(f.tip AS DECIMAL(38, 24))) AS DOUBLE) AS tips,
       CAST(sum(CAST(f.tolls AS DECIMAL(38, 24))) AS DOUBLE) AS tolls
FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f
WHERE f.ride_id IN (SELECT ride_id FROM ride_events WHERE NOT is_start)
GROUP BY 1, 2
