-- customer_order_summary: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
)
SELECT l.customer_id, COUNT(DISTINCT l.order_id)::BIGINT AS orders, COUNT(l.pizza_id)::BIGINT AS pizzas,
    (COUNT(DISTINCT l.order_id) FILTER (WHERE d.delivered))::BIGINT AS delivered_orders,
    (COUNT(DISTINCT l.order_id) FILTER (WHERE NOT d.delivered))::BIGINT AS cancelled_orders,
    MIN(l.order_time) AS first_order_time, MAX(l.order_time) AS last_order_time
FROM customer_orders l LEFT JOIN deliveries d ON d.order_id = l.order_id
GROUP BY l.customer_id
