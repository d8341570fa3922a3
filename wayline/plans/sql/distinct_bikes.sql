SELECT count(DISTINCT bike_id) AS n FROM bike_trips
