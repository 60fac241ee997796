WITH pizzas AS (
  SELECT customer_id, order_id,
         [COALESCE(CAST(pizza_id AS VARCHAR), 'none'),
          CAST(CASE WHEN COALESCE(exclusions, '') IN ('', 'null') THEN [] ELSE LIST_SORT(STRING_SPLIT(exclusions, ', ')) END AS VARCHAR),
          CAST(CASE WHEN COALESCE(extras, '') IN ('', 'null') THEN [] ELSE LIST_SORT(STRING_SPLIT(extras, ', ')) END AS VARCHAR)] AS pizza
  FROM customer_orders
), contents AS (
  SELECT customer_id, order_id, LIST(pizza ORDER BY pizza) AS pizzas FROM pizzas GROUP BY ALL
)
SELECT customer_id, COUNT(*) AS orders, COUNT(DISTINCT pizzas) AS distinct_contents,
       COUNT(*) - COUNT(DISTINCT pizzas) AS repeat_orders,
       (COUNT(*) - COUNT(DISTINCT pizzas)) / COUNT(*) AS repeat_share
FROM contents GROUP BY customer_id
