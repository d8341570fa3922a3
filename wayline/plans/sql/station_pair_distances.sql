SELECT a.station_id AS station_id_a, a.name AS name_a, b.station_id AS station_id_b, b.name AS name_b,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM bike_stations a JOIN bike_stations b ON a.name <> b.name
