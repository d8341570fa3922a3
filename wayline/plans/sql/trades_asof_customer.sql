WITH t AS (SELECT DISTINCT * FROM trades),
v AS (SELECT customer_id, ts AS customer_ts, customer_info FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, ts ORDER BY arrival_ts DESC, customer_info DESC) AS rn
        FROM customer_versions) WHERE rn = 1)
SELECT t.ts, t.customer_id, t.trade_info, v.customer_ts, v.customer_info
FROM t ASOF LEFT JOIN v ON t.customer_id = v.customer_id AND t.ts >= v.customer_ts
