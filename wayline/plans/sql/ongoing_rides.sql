WITH b AS (SELECT query_id, issued_at, kind, regexp_replace(body, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS b FROM taxi_requests),
q AS (SELECT query_id, issued_at, CAST(b AS BIGINT) AS m FROM b WHERE kind = 'ongoing' AND regexp_matches(b, '^[+-]?[0-9]+$')),
r AS (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) x),
j AS (SELECT q.query_id, q.issued_at, q.m, r.*,
             row_number() OVER (PARTITION BY q.query_id, r.taxi_id ORDER BY r.event_time DESC, r.is_start ASC, r.ride_id ASC) AS rn
      FROM q JOIN r ON r.event_time <= q.issued_at)
SELECT query_id, taxi_id, ride_id, start_time, driver_id FROM j
WHERE rn = 1 AND is_start AND floor((epoch_us(issued_at) - epoch_us(start_time)) / 60000000.0) >= m
