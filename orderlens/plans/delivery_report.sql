-- delivery_report: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
rated AS (SELECT DISTINCT order_id, rating FROM runner_ratings WHERE rating IS NULL OR rating BETWEEN 1 AND 5),
placed AS (
    SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
        COUNT(pizza_id) AS total_pizzas
    FROM customer_orders GROUP BY order_id
),
x AS (
    SELECT p.customer_id, r.order_id, d.runner_id, r.rating, p.order_time, d.pickup_time,
        (epoch_us(d.pickup_time) - epoch_us(p.order_time)) // 1000000 AS prep_seconds,
        d.duration, (d.distance * 60000)::HUGEINT AS num, (d.duration * 1000)::HUGEINT AS den,
        p.total_pizzas
    FROM rated r JOIN deliveries d ON d.order_id = r.order_id JOIN placed p ON p.order_id = r.order_id
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time, prep_seconds::BIGINT AS prep_seconds,
    duration, (sign(num) * sign(den) * ((2 * abs(num) * 100 + abs(den)) // (2 * abs(NULLIF(den, 0)))) / 100)::DECIMAL(12,2) AS speed_kmh, total_pizzas::BIGINT AS total_pizzas
FROM x
