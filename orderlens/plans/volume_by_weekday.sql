-- volume_by_weekday: DuckDB statement of the result, over the raw tables.
SELECT dayofweek(order_time)::INTEGER AS order_weekday, COUNT(pizza_id)::BIGINT AS total_volume
FROM customer_orders GROUP BY order_weekday
