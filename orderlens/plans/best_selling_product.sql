-- best_selling_product: DuckDB statement of the result, over the raw tables.
SELECT m.product_name, COUNT(*)::BIGINT AS total_purchases
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY total_purchases DESC, m.product_name
LIMIT 1
