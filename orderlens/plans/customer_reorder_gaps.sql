-- customer_reorder_gaps: DuckDB statement of the result, over the raw tables.
WITH placed AS (
    SELECT customer_id, order_id, MIN(order_time) AS t FROM customer_orders GROUP BY customer_id, order_id
),
gaps AS (
    SELECT customer_id,
        epoch_us(t) - epoch_us(LAG(t) OVER (PARTITION BY customer_id ORDER BY t)) AS gap
    FROM placed
)
SELECT customer_id, COUNT(*)::BIGINT AS orders,
    AVG(gap) / 3600000000.0 AS mean_gap_hours, MAX(gap) / 3600000000.0 AS max_gap_hours
FROM gaps GROUP BY customer_id HAVING COUNT(*) >= 2
