-- top_exclusion: DuckDB statement of the result, over the raw tables.
WITH elements AS (
    SELECT TRY_CAST(unnest(string_split(exclusions, ', ')) AS INTEGER) AS topping_id
    FROM customer_orders WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')
)
SELECT t.topping_name, COUNT(*)::BIGINT AS times_excluded
FROM elements e JOIN pizza_toppings t ON t.topping_id = e.topping_id
GROUP BY t.topping_name
ORDER BY times_excluded DESC, t.topping_name LIMIT 1
