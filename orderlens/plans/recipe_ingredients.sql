-- recipe_ingredients: DuckDB statement of the result, over the raw tables.
WITH parts AS (
    SELECT r.pizza_id, u.pos, TRY_CAST(u.id AS INTEGER) AS topping_id
    FROM pizza_recipes r,
        unnest(string_split(r.toppings, ', ')) WITH ORDINALITY AS u(id, pos)
    WHERE r.toppings IS NOT NULL AND r.toppings NOT IN ('', 'null')
)
SELECT n.pizza_name, string_agg(t.topping_name, ', ' ORDER BY p.pos) AS standard_ingredients
FROM parts p
JOIN pizza_toppings t ON t.topping_id = p.topping_id
JOIN pizza_names n ON n.pizza_id = p.pizza_id
GROUP BY n.pizza_name
