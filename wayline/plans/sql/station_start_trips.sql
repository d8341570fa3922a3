SELECT t.trip_id, s.station_id, s.name AS station_name
FROM (SELECT DISTINCT trip_id, start_terminal FROM bike_trips) t
JOIN bike_stations s ON t.start_terminal = s.station_id
