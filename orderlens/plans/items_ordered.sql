-- items_ordered: DuckDB statement of the result, over the raw tables.
SELECT COUNT(pizza_id)::BIGINT AS total_pizzas_ordered FROM customer_orders
