WITH t AS (SELECT DISTINCT * FROM trades WHERE regexp_full_match(trade_info, '(BUY|SELL) [0-9]+ [^ ]+ @ [0-9]+\.[0-9]{2}')),
a AS (SELECT *, CAST(split_part(trade_info, ' ', 2) AS DECIMAL(12, 0)) * CAST(split_part(trade_info, ' ', 5) AS DECIMAL(12, 2)) AS amount FROM t),
s AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id, CAST(ts AS DATE) ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS turnover FROM a),
v AS (SELECT customer_id, ts AS since, customer_info FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, ts ORDER BY arrival_ts DESC, customer_info DESC) AS rn
        FROM customer_versions) WHERE rn = 1),
j AS (SELECT s.*, TRY_CAST(regexp_extract(v.customer_info, '(?:^|;)limit=([0-9]+)(?:;|$)', 1) AS BIGINT) AS credit_limit
      FROM s ASOF JOIN v ON s.customer_id = v.customer_id AND s.ts >= v.since)
SELECT ts, customer_id, trade_info, CAST(turnover AS DECIMAL(18, 2)) AS turnover, credit_limit FROM j WHERE turnover > credit_limit
