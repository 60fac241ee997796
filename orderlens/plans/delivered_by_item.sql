-- delivered_by_item: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
)
SELECT pizza_id, COUNT(*)::BIGINT AS number_sold
FROM customer_orders
WHERE pizza_id IS NOT NULL AND order_id IN (SELECT order_id FROM delivered_ids)
GROUP BY pizza_id
