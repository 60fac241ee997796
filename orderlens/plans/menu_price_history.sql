SELECT p.customer_id,
       CAST(SUM(v.price) AS BIGINT) AS total_sales,
       CAST(COALESCE(SUM(v.price * CASE WHEN m.product_name = 'salmon nigiri' THEN 20 ELSE 10 END), 0) AS BIGINT) AS total_points
FROM purchases p
JOIN menu m USING (product_id)
LEFT JOIN LATERAL (
  SELECT e.price FROM menu_prices e
  WHERE e.product_id = p.product_id AND e.valid_from <= p.order_date
  ORDER BY e.valid_from DESC, e.entry_id DESC LIMIT 1
) v ON TRUE
GROUP BY p.customer_id
