WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
best AS (SELECT bike_id FROM t GROUP BY bike_id ORDER BY sum(duration) DESC, bike_id DESC LIMIT 1),
r AS (
  SELECT trip_id, start_station, end_station,
         try_strptime(start_date, '%-m/%-d/%Y %-H:%-M') AS start_time,
         try_strptime(end_date, '%-m/%-d/%Y %-H:%-M') AS end_time
  FROM t WHERE bike_id = (SELECT bike_id FROM best))
SELECT CAST(row_number() OVER (ORDER BY start_time, trip_id) AS INTEGER) AS leg,
       trip_id, start_station, end_station, start_time, end_time
FROM r
