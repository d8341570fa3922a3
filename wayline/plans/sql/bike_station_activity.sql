WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, start_terminal, end_terminal FROM bike_trips)
SELECT s.station_id, s.name,
       (SELECT count(*) FROM t WHERE t.start_terminal = s.station_id) AS starts,
       (SELECT count(*) FROM t WHERE t.end_terminal = s.station_id) AS ends
FROM bike_stations s
