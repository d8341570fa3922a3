SELECT CAST(f.start_time AS DATE) AS day, upper(trim(f.payment_type)) AS payment_type,
       count(*) AS fares, count(*) FILTER (WHERE f.tip > 0) AS tipped,
       CAST(sum(CAST(f.total_fare AS DECIMAL(38, 24))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(f.tip AS DECIMAL(38, 24))) AS DOUBLE) AS tips
FROM (SELECT DISTINCT ON (ride_id) * FROM ride_fares ORDER BY ride_id, arrival_ts) f
GROUP BY 1, 2
