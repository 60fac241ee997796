-- hourly_weekday_heatmap: DuckDB statement of the result, over the raw tables.
SELECT dayofweek(order_time)::INTEGER AS weekday, hour(order_time)::INTEGER AS hour,
    COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(pizza_id)::BIGINT AS pizzas
FROM customer_orders GROUP BY weekday, hour
