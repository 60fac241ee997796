WITH delivered AS (
    SELECT DISTINCT order_id FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')
), pizzas AS (
    SELECT pizza_id, DAYOFWEEK(order_time)::INT AS weekday, HOUR(order_time)::INT AS hour,
        (SELECT ARG_MAX(ROW(price), ROW(valid_from, entry_id))[1] FROM pizza_prices p
         WHERE p.pizza_id = l.pizza_id AND p.valid_from <= l.order_time::DATE) AS price
    FROM (SELECT pizza_id, order_time FROM customer_orders SEMI JOIN delivered USING (order_id)
          WHERE pizza_id IS NOT NULL) l
)
SELECT pizza_id, weekday, hour, COUNT(*) AS pizzas, COALESCE(SUM(price), 0)::BIGINT AS revenue
FROM pizzas GROUP BY CUBE (pizza_id, weekday, hour)
