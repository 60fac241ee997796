-- first_purchases: DuckDB statement of the result, over the raw tables.
WITH counted AS (
    SELECT p.customer_id, p.order_date, m.product_name
    FROM purchases p JOIN menu m ON p.product_id = m.product_id
    WHERE p.order_date IS NOT NULL
)
SELECT DISTINCT customer_id, product_name FROM counted
QUALIFY order_date = MIN(order_date) OVER (PARTITION BY customer_id)
