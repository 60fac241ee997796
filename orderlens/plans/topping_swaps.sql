WITH numbered AS (
  SELECT ROW_NUMBER() OVER () AS line, pizza_id, exclusions, extras FROM customer_orders
), excluded AS (
  SELECT DISTINCT line, pizza_id, topping_id, topping_name
  FROM (SELECT line, pizza_id, UNNEST(STRING_SPLIT(exclusions, ', ')) AS id FROM numbered)
  JOIN pizza_toppings ON TRY_CAST(id AS INTEGER) = topping_id
), added AS (
  SELECT DISTINCT line, topping_id, topping_name
  FROM (SELECT line, UNNEST(STRING_SPLIT(extras, ', ')) AS id FROM numbered)
  JOIN pizza_toppings ON TRY_CAST(id AS INTEGER) = topping_id
), counted AS (
  SELECT pizza_id, pizza_name, e.topping_id AS excluded_id, e.topping_name AS excluded_name,
         a.topping_id AS added_id, a.topping_name AS added_name, COUNT(*) AS times_swapped
  FROM excluded e JOIN added a ON a.line = e.line AND a.topping_id <> e.topping_id JOIN pizza_names USING (pizza_id)
  GROUP BY ALL
)
SELECT pizza_id, pizza_name, excluded_id, excluded_name, added_id, added_name,
       RANK() OVER (PARTITION BY pizza_id ORDER BY times_swapped DESC) AS rank, times_swapped
FROM counted QUALIFY rank <= 5
