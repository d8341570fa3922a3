SELECT name_a, name_b, distance FROM (
  SELECT a.station_id AS ida, a.name AS name_a, b.station_id AS idb, b.name AS name_b,
         sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
  FROM bike_stations a JOIN bike_stations b ON a.name <> b.name)
ORDER BY distance DESC, name_a COLLATE "C", name_b COLLATE "C", ida, idb
LIMIT 1
