WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
), timed AS (
  SELECT order_id, runner_id, pickup_time + TO_MICROSECONDS((duration * 60000000)::BIGINT) AS delivered_at
  FROM deliveries WHERE delivered AND pickup_time IS NOT NULL AND duration IS NOT NULL
)
SELECT DISTINCT order_id, order_time, runner_id, delivered_at,
       (EPOCH_US(delivered_at) - EPOCH_US(order_time)) / 60000000 AS minutes_taken
FROM customer_orders JOIN timed USING (order_id)
WHERE delivered_at > order_time + INTERVAL 45 MINUTE
