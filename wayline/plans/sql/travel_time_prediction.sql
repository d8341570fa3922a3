WITH c AS (SELECT *, CAST(start_lon AS DOUBLE) AS slon, CAST(start_lat AS DOUBLE) AS slat,
                  CAST(end_lon AS DOUBLE) AS elon, CAST(end_lat AS DOUBLE) AS elat
           FROM (SELECT DISTINCT ON (ride_id, is_start) * FROM ride_events ORDER BY ride_id, is_start, arrival_ts) r WHERE coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false)),
f AS (SELECT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS t,
             floor((74.05 - abs(elon)) / 0.0014) + 250 * floor((41.0 - elat) / 0.00125) AS cell,
             trunc((CAST(trunc(degrees(atan2(slat - elat, (slon - elon) * cos(elat)))) AS INTEGER) + 179) / 45.0) AS sector,
             110.25 * sqrt(pow(slat - elat, 2) + pow((slon - elon) * cos(elat), 2)) AS km,
             (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes
      FROM c),
s AS (SELECT a.ride_id, a.km,
             (SELECT count(*) FROM f b WHERE NOT b.is_start AND b.cell = a.cell AND b.sector = a.sector AND b.t < a.t) AS n,
             (SELECT sum(b.km * b.minutes) FROM f b WHERE NOT b.is_start AND b.cell = a.cell AND b.sector = a.sector AND b.t < a.t) AS sxy,
             (SELECT sum(b.km * b.km) FROM f b WHERE NOT b.is_start AND b.cell = a.cell AND b.sector = a.sector AND b.t < a.t) AS sxx
      FROM f a WHERE a.is_start)
SELECT ride_id, CASE WHEN n >= 2 AND sxx <> 0 THEN CAST(trunc(km * sxy / sxx) AS INTEGER) ELSE -1 END AS minutes FROM s
