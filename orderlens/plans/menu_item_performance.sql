-- menu_item_performance: DuckDB statement of the result, over the raw tables.
WITH enrolled AS (
    SELECT DISTINCT customer_id, join_date FROM members WHERE join_date IS NOT NULL
),
sold AS (
    SELECT p.product_id, COUNT(*) AS units, COUNT(DISTINCT p.customer_id) AS buyers,
        COUNT(*) FILTER (WHERE p.order_date >= e.join_date) AS member_units
    FROM purchases p LEFT JOIN enrolled e ON e.customer_id = p.customer_id
    GROUP BY p.product_id
)
SELECT m.product_id, m.product_name, COALESCE(s.units, 0)::BIGINT AS units_sold,
    (COALESCE(s.units, 0) * m.price)::BIGINT AS revenue, COALESCE(s.buyers, 0)::BIGINT AS buyers,
    s.member_units / s.units AS member_share
FROM menu m LEFT JOIN sold s ON s.product_id = m.product_id
