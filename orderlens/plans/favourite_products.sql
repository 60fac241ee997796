-- favourite_products: DuckDB statement of the result, over the raw tables.
WITH counts AS (
    SELECT p.customer_id, m.product_name, COUNT(*) AS n
    FROM purchases p JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id, m.product_name
)
SELECT customer_id, product_name, n::BIGINT AS order_count FROM counts
QUALIFY n = MAX(n) OVER (PARTITION BY customer_id)
