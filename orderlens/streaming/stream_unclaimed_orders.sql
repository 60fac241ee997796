SELECT DISTINCT order_id, order_time, order_time + INTERVAL 20 MINUTE AS alert_time
FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
  AND order_time + INTERVAL 20 MINUTE <= (SELECT MAX(order_time) FROM customer_orders)
