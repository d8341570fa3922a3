WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
ledger AS (
  SELECT start_terminal AS station_id,
         CAST(try_strptime(start_date, '%-m/%-d/%Y %-H:%-M') AS DATE) AS day, 1 AS departure, 0 AS arrival
  FROM t
  UNION ALL
  SELECT end_terminal, CAST(try_strptime(end_date, '%-m/%-d/%Y %-H:%-M') AS DATE), 0, 1
  FROM t),
flow AS (
  SELECT station_id, day, CAST(sum(departure) AS BIGINT) AS departures, CAST(sum(arrival) AS BIGINT) AS arrivals
  FROM ledger GROUP BY station_id, day)
SELECT f.station_id, s.name AS station_name, f.day, f.departures, f.arrivals,
       f.arrivals - f.departures AS net_inflow
FROM flow f LEFT JOIN (SELECT DISTINCT ON (station_id) station_id, name FROM bike_stations) s
  ON f.station_id = s.station_id
