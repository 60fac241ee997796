-- unique_orders: DuckDB statement of the result, over the raw tables.
SELECT COUNT(DISTINCT order_id)::BIGINT AS unique_orders FROM customer_orders
