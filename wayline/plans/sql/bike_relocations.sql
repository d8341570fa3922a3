WITH t AS (SELECT DISTINCT ON (trip_id) *, try_strptime(start_date, '%-m/%-d/%Y %-H:%-M') AS start_time FROM bike_trips),
m AS (SELECT bike_id, start_terminal, lag(end_terminal) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS from_terminal
      FROM t WHERE start_time IS NOT NULL)
SELECT from_terminal, start_terminal AS to_terminal, count(*) AS moves, count(DISTINCT bike_id) AS bikes
FROM m WHERE from_terminal <> start_terminal GROUP BY ALL
