WITH pizzas AS (
  SELECT customer_id, order_id, order_time,
         [COALESCE(CAST(pizza_id AS VARCHAR), 'none'),
          CAST(CASE WHEN COALESCE(exclusions, '') IN ('', 'null') THEN [] ELSE LIST_SORT(STRING_SPLIT(exclusions, ', ')) END AS VARCHAR),
          CAST(CASE WHEN COALESCE(extras, '') IN ('', 'null') THEN [] ELSE LIST_SORT(STRING_SPLIT(extras, ', ')) END AS VARCHAR)] AS pizza
  FROM customer_orders
), contents AS (
  SELECT customer_id, order_id, MAX(order_time) AS order_time, LIST(pizza ORDER BY pizza) AS pizzas
  FROM pizzas GROUP BY customer_id, order_id
), repeated AS (
  SELECT customer_id, ARG_MAX(order_id, (order_time, order_id)) AS last_order_id, COUNT(*) AS times_ordered
  FROM contents GROUP BY customer_id, pizzas HAVING COUNT(*) > 1
)
SELECT customer_id, last_order_id, RANK() OVER (PARTITION BY customer_id ORDER BY times_ordered DESC) AS rank, times_ordered
FROM repeated QUALIFY rank <= 3
