-- changes_per_customer: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
)
SELECT customer_id,
    COUNT(*) FILTER (WHERE (coalesce(exclusions NOT IN ('', 'null'), false)) OR (coalesce(extras NOT IN ('', 'null'), false)))::BIGINT AS with_changes,
    COUNT(*) FILTER (WHERE NOT ((coalesce(exclusions NOT IN ('', 'null'), false)) OR (coalesce(extras NOT IN ('', 'null'), false))))::BIGINT AS no_changes
FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered_ids)
GROUP BY customer_id
