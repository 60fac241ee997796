-- largest_order: DuckDB statement of the result, over the raw tables.
SELECT order_id, COUNT(pizza_id)::BIGINT AS pizzas_in_order
FROM customer_orders GROUP BY order_id
ORDER BY pizzas_in_order DESC, order_id LIMIT 1
