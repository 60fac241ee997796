-- revenue_with_extras: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
), prices AS (
    SELECT * FROM (VALUES ('Smokehouse', 12), ('Garden Patch', 10), ('Four Cheese', 11),
                          ('Firecracker', 13), ('Harbour Catch', 14), ('Truffle Shroom', 15)) AS t(pizza_name, price)
),
x AS (
    SELECT COALESCE(p.price, 0) AS price,
        CASE WHEN l.extras IS NULL OR l.extras IN ('', 'null') THEN 0
             ELSE len(string_split(l.extras, ', ')) END AS extras
    FROM customer_orders l
    LEFT JOIN pizza_names n ON n.pizza_id = l.pizza_id
    LEFT JOIN prices p ON p.pizza_name = n.pizza_name
    WHERE l.order_id IN (SELECT order_id FROM delivered_ids)
)
SELECT COALESCE(SUM(price), 0)::BIGINT AS base_total, COALESCE(SUM(extras), 0)::BIGINT AS extras_total,
    (COALESCE(SUM(price), 0) + COALESCE(SUM(extras), 0))::BIGINT AS grand_total
FROM x
