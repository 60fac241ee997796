-- validate_order_lines: DuckDB statement of the result, over the raw tables.
WITH elements AS (
    SELECT list, TRY_CAST(unnest(string_split(list, ', ')) AS INTEGER) AS topping_id
    FROM (SELECT exclusions AS list FROM customer_orders UNION SELECT extras FROM customer_orders)
    WHERE list IS NOT NULL AND list NOT IN ('', 'null')
),
bad AS (
    SELECT DISTINCT list FROM elements
    WHERE topping_id IS NULL OR topping_id NOT IN (SELECT topping_id FROM pizza_toppings)
),
parsed AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup,
        NULLIF(pickup_time, 'null') AS raw_pickup,
        NULLIF(distance, 'null') AS raw_distance,
        NULLIF(duration, 'null') AS raw_duration,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
)
SELECT 'null_pizza_id' AS "check", COUNT(*) FILTER (WHERE pizza_id IS NULL)::BIGINT AS rows FROM customer_orders
UNION ALL
SELECT 'unknown_pizza_id', COUNT(*)::BIGINT FROM customer_orders
WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL
SELECT 'unknown_topping', COUNT(*)::BIGINT FROM customer_orders
WHERE exclusions IN (SELECT list FROM bad) OR extras IN (SELECT list FROM bad)
UNION ALL
SELECT 'line_without_courier', COUNT(*)::BIGINT FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders)
UNION ALL
SELECT 'repeated_courier_row', (SELECT COUNT(*) FROM runner_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM runner_orders))
UNION ALL
SELECT 'unparsable_delivery_value', COUNT(DISTINCT order_id)::BIGINT FROM parsed
WHERE (raw_pickup IS NOT NULL AND pickup IS NULL)
   OR (raw_distance IS NOT NULL AND distance IS NULL)
   OR (raw_duration IS NOT NULL AND duration IS NULL)
UNION ALL
SELECT 'pickup_before_order', COUNT(DISTINCT p.order_id)::BIGINT
FROM parsed p JOIN customer_orders l ON l.order_id = p.order_id
WHERE p.delivered AND p.pickup < l.order_time
