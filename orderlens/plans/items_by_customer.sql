-- items_by_customer: DuckDB statement of the result, over the raw tables.
SELECT customer_id, pizza_id, COUNT(*)::BIGINT AS number_sold
FROM customer_orders WHERE pizza_id IS NOT NULL
GROUP BY customer_id, pizza_id
