-- volume_by_hour: DuckDB statement of the result, over the raw tables.
SELECT hour(order_time)::INTEGER AS order_hour, COUNT(pizza_id)::BIGINT AS total_pizzas
FROM customer_orders GROUP BY order_hour
