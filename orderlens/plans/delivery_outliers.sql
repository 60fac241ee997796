-- delivery_outliers: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
speeds AS (
    SELECT order_id, distance::DOUBLE / duration::DOUBLE * 60 AS value
    FROM deliveries WHERE delivered AND distance IS NOT NULL AND duration > 0
),
preps AS (
    SELECT l.order_id, COUNT(l.pizza_id) AS pizza_count,
        (epoch_us(ANY_VALUE(d.pickup_time)) - epoch_us(MIN(l.order_time))) / 60000000.0 AS value
    FROM customer_orders l JOIN deliveries d ON d.order_id = l.order_id
    WHERE d.delivered AND d.pickup_time IS NOT NULL
    GROUP BY l.order_id
),
speed_base AS (SELECT median(value) AS baseline FROM speeds),
prep_base AS (SELECT pizza_count, median(value) AS baseline FROM preps GROUP BY pizza_count)
SELECT s.order_id, 'speed' AS metric, s.value, b.baseline
FROM speeds s, speed_base b WHERE s.value > 1.5 * b.baseline
UNION ALL
SELECT p.order_id, 'prep_time' AS metric, p.value, b.baseline
FROM preps p JOIN prep_base b ON b.pizza_count = p.pizza_count WHERE p.value > 1.5 * b.baseline
