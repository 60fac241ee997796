-- prep_time_by_size: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
per_order AS (
    SELECT l.order_id, COUNT(l.pizza_id) AS pizza_count,
        (epoch_us(ANY_VALUE(d.pickup_time)) - epoch_us(MIN(l.order_time)))::HUGEINT AS micros
    FROM customer_orders l JOIN deliveries d ON d.order_id = l.order_id
    WHERE d.delivered AND d.pickup_time IS NOT NULL
    GROUP BY l.order_id
),
hundredths AS (
    SELECT pizza_count,
        sign(micros) * ((2 * abs(micros) * 100 + 60000000) // 120000000) AS h
    FROM per_order
),
sums AS (SELECT pizza_count, SUM(h)::HUGEINT AS num, (COUNT(*) * 100)::HUGEINT AS den FROM hundredths GROUP BY pizza_count)
SELECT pizza_count::BIGINT AS pizza_count, (sign(num) * sign(den) * ((2 * abs(num) * 10 + abs(den)) // (2 * abs(NULLIF(den, 0)))) / 10)::DECIMAL(12,1) AS avg_prep_time FROM sums
