-- prep_time_per_item: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
points AS (
    SELECT COUNT(l.pizza_id)::DOUBLE AS x,
        (epoch_us(ANY_VALUE(d.pickup_time)) - epoch_us(MIN(l.order_time))) / 60000000.0 AS y
    FROM customer_orders l JOIN deliveries d ON d.order_id = l.order_id
    WHERE d.delivered AND d.pickup_time IS NOT NULL
    GROUP BY l.order_id
)
SELECT COUNT(*)::BIGINT AS n_orders, regr_slope(y, x) AS slope, corr(y, x) AS correlation FROM points
