-- net_revenue: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
), prices AS (
    SELECT * FROM (VALUES ('Smokehouse', 12), ('Garden Patch', 10), ('Four Cheese', 11),
                          ('Firecracker', 13), ('Harbour Catch', 14), ('Truffle Shroom', 15)) AS t(pizza_name, price)
), deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
revenue AS (
    SELECT SUM(p.price) AS revenue
    FROM customer_orders l
    JOIN pizza_names n ON n.pizza_id = l.pizza_id
    JOIN prices p ON p.pizza_name = n.pizza_name
    WHERE l.order_id IN (SELECT order_id FROM delivered_ids)
),
cost AS (SELECT COALESCE(SUM(distance), 0) * 0.30 AS runner_cost FROM deliveries WHERE delivered)
SELECT (r.revenue - c.runner_cost)::DECIMAL(20,5) AS actual_revenue
FROM revenue r, cost c
