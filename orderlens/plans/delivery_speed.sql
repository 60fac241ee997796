-- delivery_speed: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
x AS (
    SELECT runner_id, order_id, distance, duration,
        (distance * 60000)::HUGEINT AS num, (duration * 1000)::HUGEINT AS den
    FROM deliveries
    WHERE delivered AND distance IS NOT NULL AND duration IS NOT NULL
)
SELECT runner_id, order_id, distance, duration, (sign(num) * sign(den) * ((2 * abs(num) * 100 + abs(den)) // (2 * abs(NULLIF(den, 0)))) / 100)::DECIMAL(12,2) AS speed_kmh FROM x
