-- promo_points: DuckDB statement of the result, over the raw tables.
WITH enrolled AS (
    SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL
),
earned AS (
    SELECT p.customer_id,
        m.product_id IS NOT NULL AND month(p.order_date) = 1 AS counted,
        CASE WHEN m.product_id IS NOT NULL AND month(p.order_date) = 1 THEN
            COALESCE(m.price * CASE
                WHEN p.order_date BETWEEN e.join_date AND e.join_date + 6 THEN 20
                WHEN m.product_name = 'salmon nigiri' THEN 20
                ELSE 10 END, 0)
        ELSE 0 END AS points
    FROM purchases p
    LEFT JOIN menu m ON p.product_id = m.product_id
    LEFT JOIN enrolled e ON p.customer_id = e.customer_id
)
SELECT customer_id, SUM(points)::BIGINT AS total_points
FROM earned GROUP BY customer_id
HAVING bool_or(coalesce(counted, false))
