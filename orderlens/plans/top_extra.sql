-- top_extra: DuckDB statement of the result, over the raw tables.
WITH elements AS (
    SELECT TRY_CAST(unnest(string_split(extras, ', ')) AS INTEGER) AS topping_id
    FROM customer_orders WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')
)
SELECT t.topping_name, COUNT(*)::BIGINT AS times_added
FROM elements e JOIN pizza_toppings t ON t.topping_id = e.topping_id
GROUP BY t.topping_name
ORDER BY times_added DESC, t.topping_name LIMIT 1
