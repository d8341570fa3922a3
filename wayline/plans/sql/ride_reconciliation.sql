WITH e AS (SELECT DISTINCT ON (ride_id, is_start) ride_id, is_start, start_time FROM ride_events ORDER BY ride_id, is_start, arrival_ts),
f AS (SELECT DISTINCT ON (ride_id) ride_id, start_time, total_fare FROM ride_fares ORDER BY ride_id, arrival_ts),
i AS (SELECT ride_id FROM e UNION SELECT ride_id FROM f)
SELECT CAST(coalesce(s.start_time, n.start_time, f.start_time) AS DATE) AS day, s.ride_id IS NOT NULL AS has_start,
       n.ride_id IS NOT NULL AS has_end, f.ride_id IS NOT NULL AS has_fare, count(*) AS rides,
       CAST(sum(CAST(f.total_fare AS DOUBLE)) AS DOUBLE) AS revenue
FROM i LEFT JOIN (FROM e WHERE is_start) s USING (ride_id) LEFT JOIN (FROM e WHERE NOT is_start) n USING (ride_id) LEFT JOIN f USING (ride_id)
GROUP BY ALL
