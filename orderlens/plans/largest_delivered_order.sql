-- largest_delivered_order: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
)
SELECT order_id, COUNT(pizza_id)::BIGINT AS pizzas_in_order
FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered_ids)
GROUP BY order_id
ORDER BY pizzas_in_order DESC, order_id LIMIT 1
