-- ingredient_usage: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
),
lines AS (
    SELECT row_number() OVER () AS line_id, pizza_id, exclusions, extras
    FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered_ids)
),
standard AS (
    SELECT l.line_id, TRY_CAST(unnest(string_split(r.toppings, ', ')) AS INTEGER) AS topping_id,
        l.exclusions
    FROM lines l JOIN pizza_recipes r ON r.pizza_id = l.pizza_id
    WHERE r.toppings NOT IN ('', 'null')
),
kept AS (
    SELECT topping_id FROM standard s
    WHERE NOT list_contains(
        CASE WHEN s.exclusions IS NULL OR s.exclusions IN ('', 'null') THEN []::INTEGER[]
             ELSE list_transform(string_split(s.exclusions, ', '), lambda x: TRY_CAST(x AS INTEGER)) END,
        s.topping_id)
       OR s.topping_id IS NULL
),
added AS (
    SELECT TRY_CAST(unnest(string_split(extras, ', ')) AS INTEGER) AS topping_id
    FROM lines WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')
),
used AS (SELECT topping_id FROM kept UNION ALL SELECT topping_id FROM added)
SELECT t.topping_id, t.topping_name, COUNT(u.topping_id)::BIGINT AS times_used
FROM pizza_toppings t LEFT JOIN used u ON u.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name
