WITH deliveries AS (
    SELECT DISTINCT order_id, runner_id,
        CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
        TRY_CAST(regexp_replace(NULLIF(distance, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS distance,
        TRY_CAST(regexp_replace(NULLIF(duration, 'null'), '[A-Za-z\s]', '', 'g') AS DECIMAL(12,3)) AS duration,
        cancellation IS NULL OR cancellation IN ('', 'null') AS delivered
    FROM runner_orders
), prices AS (
  SELECT pizza_id, CASE pizza_name WHEN 'Smokehouse' THEN 12 WHEN 'Garden Patch' THEN 10 WHEN 'Four Cheese' THEN 11
                                   WHEN 'Firecracker' THEN 13 WHEN 'Harbour Catch' THEN 14 WHEN 'Truffle Shroom' THEN 15 END AS price
  FROM pizza_names
), placed AS (
  SELECT order_id, ARG_MIN(customer_id, (order_time, customer_id)) AS customer_id, MIN(order_time) AS order_time,
         COUNT(pizza_id) AS pizzas,
         SUM(COALESCE(price, 0) + CASE WHEN COALESCE(extras, '') IN ('', 'null') THEN 0 ELSE LEN(STRING_SPLIT(extras, ', ')) END) AS value
  FROM customer_orders LEFT JOIN prices USING (pizza_id) GROUP BY order_id
), scores AS (
  SELECT order_id, AVG(DISTINCT rating) AS rating FROM runner_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY order_id
)
SELECT order_id, customer_id, order_time,
       CASE WHEN delivered IS NULL THEN 'unassigned' WHEN delivered THEN 'delivered' ELSE 'cancelled' END AS outcome,
       runner_id, pizzas, CASE WHEN delivered THEN value ELSE 0 END::BIGINT AS revenue,
       CASE WHEN delivered THEN COALESCE(distance * 0.30, 0) ELSE 0 END::DECIMAL(20,5) AS courier_pay,
       distance, duration, rating
FROM placed LEFT JOIN deliveries USING (order_id) LEFT JOIN scores USING (order_id)
