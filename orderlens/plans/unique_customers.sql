-- unique_customers: DuckDB statement of the result, over the raw tables.
SELECT COUNT(DISTINCT customer_id)::BIGINT AS unique_customers FROM customer_orders
