WITH span AS (
    SELECT MIN(order_time)::DATE AS first, MAX(order_time)::DATE AS last FROM customer_orders
), ordered AS (
    SELECT pizza_id, order_time::DATE AS day, COUNT(*) AS n FROM customer_orders WHERE pizza_id IS NOT NULL GROUP BY ALL
), series AS (
    SELECT pizza_id, day::DATE AS day, COALESCE(n, 0) AS n
    FROM (SELECT DISTINCT pizza_id FROM ordered)
    CROSS JOIN (SELECT UNNEST(GENERATE_SERIES(first, last, INTERVAL 1 DAY))::DATE AS day FROM span)
    LEFT JOIN ordered USING (pizza_id, day)
), judged AS (
    SELECT a.pizza_id, a.day, a.n, LIST(b.n) AS around, MEDIAN(b.n) AS expected
    FROM series a JOIN series b ON a.pizza_id = b.pizza_id AND ABS(a.day - b.day) IN (7, 14, 21, 28)
    GROUP BY ALL HAVING COUNT(*) = 8
), spreads AS (
    SELECT *, GREATEST(1.0, LIST_MEDIAN(LIST_TRANSFORM(around, lambda n: ABS(n - expected)))) AS spread FROM judged
)
SELECT pizza_id, day, n AS ordered, expected, spread FROM spreads WHERE ABS(n - expected) > 5 * spread
