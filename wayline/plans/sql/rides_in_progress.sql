WITH r AS (SELECT DISTINCT ON (ride_id) ride_id, start_time, end_time FROM ride_events WHERE NOT is_start ORDER BY ride_id, arrival_ts),
k AS (SELECT * FROM r WHERE start_time < end_time),
p AS (SELECT start_time, end_time, unnest(generate_series(date_trunc('hour', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM k),
c AS (SELECT hour, greatest(start_time, hour) AS b, least(end_time, hour + INTERVAL 1 HOUR) AS e FROM p),
-- the most rides are under way at an instant when one of them begins
n AS (SELECT x.hour, x.b, count(*) AS n FROM (SELECT DISTINCT hour, b FROM c) x JOIN c y ON x.hour = y.hour AND y.b <= x.b AND x.b < y.e GROUP BY ALL)
SELECT hour, peak, ride_hours FROM (SELECT hour, max(n) AS peak FROM n GROUP BY hour)
JOIN (SELECT hour, sum(epoch_us(e) - epoch_us(b)) / 3600000000.0 AS ride_hours FROM c GROUP BY hour) USING (hour)
