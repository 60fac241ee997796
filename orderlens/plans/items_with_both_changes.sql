-- items_with_both_changes: DuckDB statement of the result, over the raw tables.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM runner_orders
    WHERE cancellation IS NULL OR cancellation IN ('', 'null')
)
SELECT COUNT(*) FILTER (WHERE (coalesce(exclusions NOT IN ('', 'null'), false)) AND (coalesce(extras NOT IN ('', 'null'), false)))::BIGINT AS both_changes
FROM customer_orders WHERE order_id IN (SELECT order_id FROM delivered_ids)
