-- clean_order_lines: DuckDB statement of the result, over the raw tables.
SELECT order_id, customer_id, pizza_id,
    CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
    order_time
FROM customer_orders
