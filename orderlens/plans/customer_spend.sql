-- customer_spend: DuckDB statement of the result, over the raw tables.
SELECT p.customer_id, SUM(m.price)::BIGINT AS total_sales
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
