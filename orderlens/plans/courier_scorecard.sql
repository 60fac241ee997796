-- courier_scorecard: DuckDB statement of the result, over the raw tables.
WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
),
work AS (
    SELECT runner_id, COUNT(*) AS assigned, COUNT(*) FILTER (WHERE delivered) AS delivered,
        SUM(distance) FILTER (WHERE delivered) AS km,
        AVG(distance::DOUBLE / duration::DOUBLE * 60)
            FILTER (WHERE delivered AND distance IS NOT NULL AND duration > 0) AS mean_speed_kmh
    FROM deliveries GROUP BY runner_id
),
rated AS (
    SELECT d.runner_id, COUNT(*) AS ratings, AVG(r.rating) AS avg_rating
    FROM (SELECT DISTINCT order_id, runner_id, rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5) r
    JOIN deliveries d ON d.order_id = r.order_id
    GROUP BY d.runner_id
)
SELECT w.runner_id, w.assigned::BIGINT AS assigned, w.delivered::BIGINT AS delivered,
    100.0 * w.delivered / w.assigned AS success_pct, w.km::DECIMAL(18,3) AS km, w.mean_speed_kmh,
    COALESCE(r.ratings, 0)::BIGINT AS ratings, r.avg_rating
FROM work w LEFT JOIN rated r ON r.runner_id = w.runner_id
