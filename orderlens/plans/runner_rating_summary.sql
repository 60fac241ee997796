-- runner_rating_summary: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
rated AS (SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5)
SELECT d.runner_id, COUNT(*)::BIGINT AS ratings, AVG(r.rating) AS avg_rating,
    (COUNT(*) FILTER (WHERE r.rating <= 2))::BIGINT AS low_ratings
FROM rated r JOIN deliveries d ON d.order_id = r.order_id
GROUP BY d.runner_id
