-- approx_top_products: DuckDB statement of the result (exact counts), over the raw tables.
SELECT product_id, COUNT(*)::DOUBLE AS count_est
FROM purchases WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY count_est DESC, product_id
LIMIT 10
