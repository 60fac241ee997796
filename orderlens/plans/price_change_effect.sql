WITH latest AS (
  SELECT * FROM menu_prices
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, valid_from ORDER BY entry_id DESC) = 1
), steps AS (
  SELECT product_id, valid_from AS changed_on, LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
         price AS new_price
  FROM latest
)
SELECT s.*,
       (SELECT COUNT(*) FROM purchases p WHERE p.product_id = s.product_id
        AND p.order_date >= s.changed_on - 28 AND p.order_date < s.changed_on) AS units_before,
       (SELECT COUNT(*) FROM purchases p WHERE p.product_id = s.product_id
        AND p.order_date >= s.changed_on AND p.order_date < s.changed_on + 28) AS units_after
FROM steps s
WHERE old_price <> new_price
  AND changed_on - 28 >= (SELECT MIN(order_date) FROM purchases)
  AND changed_on + 27 <= (SELECT MAX(order_date) FROM purchases)
