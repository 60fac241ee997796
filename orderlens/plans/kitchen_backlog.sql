WITH placed AS (
    SELECT order_id, MIN(order_time) AS b FROM customer_orders GROUP BY order_id
), picked AS (
    SELECT order_id, ANY_VALUE(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) AS e FROM runner_orders
    WHERE regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') GROUP BY order_id
), parts AS (
    SELECT hour_start, GREATEST(b, hour_start) AS b, LEAST(e, hour_start + INTERVAL 1 HOUR) AS e
    FROM (SELECT b, e, UNNEST(GENERATE_SERIES(DATE_TRUNC('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
          FROM placed JOIN picked USING (order_id) WHERE e > b)
), starts AS (
    -- The most orders wait at the moment when one of them starts to.
    SELECT a.hour_start, a.b, COUNT(*) AS n
    FROM (SELECT DISTINCT hour_start, b FROM parts) a
    JOIN parts p ON p.hour_start = a.hour_start AND p.b <= a.b AND p.e > a.b GROUP BY ALL
)
SELECT hour_start, (SELECT MAX(n) FROM starts s WHERE s.hour_start = p.hour_start) AS peak_orders,
       SUM(EPOCH_US(e) - EPOCH_US(b)) / 3600000000 AS mean_orders
FROM parts p GROUP BY hour_start
