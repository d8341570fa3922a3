SELECT CAST(row_number() OVER (ORDER BY duration, trip_id) AS INTEGER) AS rank, trip_id, bike_id, duration
FROM (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE duration > 10800)
ORDER BY duration, trip_id LIMIT 10
