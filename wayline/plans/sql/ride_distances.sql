WITH p AS (SELECT ride_id, is_start, CAST(start_lon AS DOUBLE) AS lon1, CAST(start_lat AS DOUBLE) AS lat1,
                  CAST(end_lon AS DOUBLE) AS lon2, CAST(end_lat AS DOUBLE) AS lat2 FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r)
SELECT ride_id, is_start,
       110.25 * sqrt(pow(lat1 - lat2, 2) + pow((lon1 - lon2) * cos(lat2), 2)) AS km_legacy,
       110.25 * sqrt(pow(lat1 - lat2, 2) + pow((lon1 - lon2) * cos(radians(lat2)), 2)) AS km_equirect
FROM p
