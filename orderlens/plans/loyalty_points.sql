-- loyalty_points: DuckDB statement of the result, over the raw tables.
SELECT p.customer_id, SUM(COALESCE(m.price * CASE WHEN m.product_name = 'salmon nigiri' THEN 20 ELSE 10 END, 0))::BIGINT AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
