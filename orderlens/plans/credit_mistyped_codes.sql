WITH codes AS (
  SELECT customer_id, product_id, TRANSLATE(TRIM(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS intended_id
  FROM purchases
)
SELECT customer_id, intended_id, COUNT(*) AS purchases,
       SUM(COALESCE(price, 0) * CASE WHEN product_name = 'salmon nigiri' THEN 20 ELSE 10 END)::BIGINT AS points,
       intended_id IN (SELECT customer_id FROM members) AS is_member
FROM codes JOIN menu USING (product_id)
WHERE customer_id <> intended_id
GROUP BY customer_id, intended_id
