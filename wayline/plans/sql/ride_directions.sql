WITH p AS (SELECT ride_id, is_start, CAST(end_lon AS DOUBLE) AS lon1, CAST(end_lat AS DOUBLE) AS lat1,
                  CAST(start_lon AS DOUBLE) AS lon2, CAST(start_lat AS DOUBLE) AS lat2 FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r),
a AS (SELECT ride_id, is_start, CAST(trunc(degrees(atan2(lat2 - lat1, (lon2 - lon1) * cos(lat1)))) AS INTEGER) + 179 AS angle FROM p)
SELECT ride_id, is_start, angle, CAST(trunc(angle / 45.0) AS INTEGER) AS sector FROM a
