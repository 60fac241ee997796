-- on_time_rate_by_week: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
placed AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
x AS (
    SELECT date_trunc('week', p.order_time)::DATE AS week_start,
        (epoch_us(d.pickup_time) - epoch_us(p.order_time)) + d.duration * 60000000 <= 45 * 60000000::BIGINT AS on_time
    FROM placed p JOIN deliveries d ON d.order_id = p.order_id
    WHERE d.delivered AND d.pickup_time IS NOT NULL AND d.duration IS NOT NULL
)
SELECT week_start, COUNT(*)::BIGINT AS measured, (COUNT(*) FILTER (WHERE on_time))::BIGINT AS on_time,
    (COUNT(*) FILTER (WHERE on_time)) / COUNT(*) AS on_time_rate
FROM x GROUP BY week_start
