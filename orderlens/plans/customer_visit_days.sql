-- customer_visit_days: DuckDB statement of the result, over the raw tables.
SELECT customer_id, COUNT(DISTINCT order_date)::BIGINT AS days_visited
FROM purchases GROUP BY customer_id
