-- member_spend_uplift: DuckDB statement of the result, over the raw tables.
WITH enrolled AS (
    SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL
),
counted AS (
    SELECT p.customer_id, p.order_date, m.price
    FROM purchases p JOIN menu m ON p.product_id = m.product_id
    WHERE p.order_date IS NOT NULL
)
SELECT e.customer_id, e.join_date,
    COALESCE(SUM(c.price) FILTER (WHERE c.order_date < e.join_date), 0)::BIGINT AS spend_before,
    (COUNT(DISTINCT c.order_date) FILTER (WHERE c.order_date < e.join_date))::BIGINT AS days_before,
    COALESCE(SUM(c.price) FILTER (WHERE c.order_date >= e.join_date), 0)::BIGINT AS spend_after,
    (COUNT(DISTINCT c.order_date) FILTER (WHERE c.order_date >= e.join_date))::BIGINT AS days_after
FROM enrolled e LEFT JOIN counted c ON c.customer_id = e.customer_id
GROUP BY e.customer_id, e.join_date
