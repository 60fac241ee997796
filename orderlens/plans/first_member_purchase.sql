-- first_member_purchase: DuckDB statement of the result, over the raw tables.
WITH enrolled AS (
    SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL
),
counted AS (
    SELECT p.customer_id, p.order_date, m.product_name
    FROM purchases p
    JOIN menu m ON p.product_id = m.product_id
    JOIN enrolled e ON p.customer_id = e.customer_id
    WHERE p.order_date >= e.join_date
)
SELECT customer_id, product_name FROM counted
QUALIFY order_date = MIN(order_date) OVER (PARTITION BY customer_id)
