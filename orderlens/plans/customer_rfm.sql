-- customer_rfm: DuckDB statement of the result, over the raw tables.
SELECT p.customer_id, MAX(p.order_date) AS last_purchase,
    (DATE '2023-01-01' - MAX(p.order_date))::INTEGER AS recency_days,
    COUNT(DISTINCT p.order_date)::BIGINT AS frequency,
    COALESCE(SUM(m.price), 0)::BIGINT AS monetary
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY p.customer_id
