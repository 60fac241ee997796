SELECT TIME_BUCKET(INTERVAL 15 MINUTE, order_time) AS quarter_start, COUNT(*) AS pizzas
FROM customer_orders
WHERE pizza_id IS NOT NULL
GROUP BY 1
HAVING quarter_start + INTERVAL 15 MINUTE + INTERVAL 3 DAY <= (SELECT MAX(order_time) FROM customer_orders)
