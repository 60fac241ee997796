-- premember_spend: DuckDB statement of the result, over the raw tables.
WITH enrolled AS (
    SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL
)
SELECT p.customer_id, COUNT(*)::BIGINT AS total_items, SUM(m.price)::BIGINT AS total_amount_spent
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
JOIN enrolled e ON p.customer_id = e.customer_id
WHERE p.order_date < e.join_date
GROUP BY p.customer_id
