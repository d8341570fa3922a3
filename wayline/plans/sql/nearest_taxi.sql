WITH d AS (WITH b AS (SELECT query_id, issued_at, kind, regexp_replace(body, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS b FROM taxi_requests),
q AS (SELECT query_id, issued_at, CAST(regexp_extract(b, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t]*,[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$', 1) AS FLOAT) AS qlon, CAST(regexp_extract(b, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t]*,[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$', 2) AS FLOAT) AS qlat
      FROM b WHERE kind = 'nearest' AND regexp_matches(b, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t]*,[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$')),
e AS (SELECT ride_id, taxi_id, end_time, end_lon, end_lat FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r
      WHERE NOT is_start AND end_lon IS NOT NULL AND end_lat IS NOT NULL)
SELECT q.query_id, e.taxi_id, e.ride_id, e.end_time AS event_time,
       CAST(110.25 * sqrt(pow(CAST(q.qlat AS DOUBLE) - CAST(e.end_lat AS DOUBLE), 2)
            + pow((CAST(q.qlon AS DOUBLE) - CAST(e.end_lon AS DOUBLE)) * cos(CAST(e.end_lat AS DOUBLE)), 2)) AS FLOAT) AS km
FROM q JOIN e ON e.end_time >= q.issued_at WHERE q.qlon <> 0)
SELECT query_id, taxi_id, km, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY km, event_time, taxi_id, ride_id) AS rn FROM d)
WHERE rn = 1
