-- daily_revenue: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
), prices AS (
    SELECT * FROM (VALUES ('Smokehouse', 12), ('Garden Patch', 10), ('Four Cheese', 11),
                          ('Firecracker', 13), ('Harbour Catch', 14), ('Truffle Shroom', 15)) AS t(pizza_name, price)
)
SELECT l.order_time::DATE AS day, COUNT(l.pizza_id)::BIGINT AS pizzas,
    COALESCE(SUM(p.price) FILTER (WHERE l.pizza_id IS NOT NULL), 0)::BIGINT AS revenue
FROM customer_orders l
LEFT JOIN pizza_names n ON n.pizza_id = l.pizza_id
LEFT JOIN prices p ON p.pizza_name = n.pizza_name
WHERE l.order_id IN (SELECT order_id FROM delivered_ids)
GROUP BY day
