SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total
FROM (SELECT DISTINCT ON (trip_id) * FROM bike_trips)
GROUP BY bike_id
