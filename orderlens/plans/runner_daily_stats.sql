-- runner_daily_stats: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
days AS (SELECT order_id, MIN(order_time)::DATE AS day FROM customer_orders GROUP BY order_id)
SELECT d.runner_id, y.day, COUNT(*)::BIGINT AS assigned,
    (COUNT(*) FILTER (WHERE d.delivered))::BIGINT AS delivered,
    (COUNT(*) FILTER (WHERE NOT d.delivered))::BIGINT AS cancelled,
    (SUM(d.distance) FILTER (WHERE d.delivered))::DECIMAL(18,3) AS km,
    AVG(d.distance::DOUBLE / d.duration::DOUBLE * 60)
        FILTER (WHERE d.delivered AND d.distance IS NOT NULL AND d.duration > 0) AS mean_speed_kmh
FROM deliveries d JOIN days y ON y.order_id = d.order_id
GROUP BY d.runner_id, y.day
