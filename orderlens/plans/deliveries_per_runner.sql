-- deliveries_per_runner: DuckDB statement of the result, over the raw tables.
SELECT runner_id, COUNT(DISTINCT order_id)::BIGINT AS successful_deliveries
FROM runner_orders
WHERE cancellation IS NULL OR cancellation IN ('', 'null')
GROUP BY runner_id
