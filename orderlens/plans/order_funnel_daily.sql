-- order_funnel_daily: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
placed AS (SELECT DISTINCT order_id, order_time::DATE AS day FROM customer_orders)
SELECT p.day, COUNT(*)::BIGINT AS placed, COUNT(d.order_id)::BIGINT AS assigned,
    COUNT(d.pickup_time)::BIGINT AS picked_up,
    (COUNT(*) FILTER (WHERE d.delivered))::BIGINT AS delivered,
    (COUNT(*) FILTER (WHERE NOT d.delivered))::BIGINT AS cancelled
FROM placed p LEFT JOIN deliveries d ON d.order_id = p.order_id
GROUP BY p.day
