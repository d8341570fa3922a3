WITH s AS (SELECT DISTINCT ride_id FROM ride_events WHERE is_start),
f AS (SELECT DISTINCT ride_id FROM ride_fares)
SELECT ride_id, 'ride' AS side FROM s WHERE ride_id NOT IN (SELECT ride_id FROM f)
UNION ALL
SELECT ride_id, 'fare' AS side FROM f WHERE ride_id NOT IN (SELECT ride_id FROM s)
