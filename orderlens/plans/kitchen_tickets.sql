-- kitchen_tickets: DuckDB statement of the result, over the raw tables.
WITH lines AS (
    SELECT row_number() OVER () AS line_id, order_id, pizza_id, exclusions, extras FROM customer_orders
),
excl AS (
    SELECT l.line_id, string_agg(t.topping_name, ', ' ORDER BY u.pos) AS names
    FROM lines l,
        unnest(string_split(l.exclusions, ', ')) WITH ORDINALITY AS u(id, pos)
    JOIN pizza_toppings t ON t.topping_id = TRY_CAST(u.id AS INTEGER)
    WHERE l.exclusions IS NOT NULL AND l.exclusions NOT IN ('', 'null')
    GROUP BY l.line_id
),
extra AS (
    SELECT l.line_id, string_agg(t.topping_name, ', ' ORDER BY u.pos) AS names
    FROM lines l,
        unnest(string_split(l.extras, ', ')) WITH ORDINALITY AS u(id, pos)
    JOIN pizza_toppings t ON t.topping_id = TRY_CAST(u.id AS INTEGER)
    WHERE l.extras IS NOT NULL AND l.extras NOT IN ('', 'null')
    GROUP BY l.line_id
)
SELECT l.order_id, l.pizza_id,
    n.pizza_name
        || CASE WHEN x.names IS NOT NULL THEN ' - Exclude ' || x.names ELSE '' END
        || CASE WHEN a.names IS NOT NULL THEN ' - Extra ' || a.names ELSE '' END AS ticket
FROM lines l
LEFT JOIN pizza_names n ON n.pizza_id = l.pizza_id
LEFT JOIN excl x ON x.line_id = l.line_id
LEFT JOIN extra a ON a.line_id = l.line_id
