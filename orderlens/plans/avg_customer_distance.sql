-- avg_customer_distance: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
sums AS (
    SELECT l.customer_id, SUM(d.distance * 1000)::HUGEINT AS num, (COUNT(d.distance) * 1000)::HUGEINT AS den
    FROM customer_orders l JOIN deliveries d ON d.order_id = l.order_id
    WHERE d.delivered
    GROUP BY l.customer_id
)
SELECT customer_id, (sign(num) * sign(den) * ((2 * abs(num) * 10 + abs(den)) // (2 * abs(NULLIF(den, 0)))) / 10)::DECIMAL(12,1) AS avg_distance_km FROM sums
