-- product_affinity_pairs: DuckDB statement of the result, over the raw tables.
WITH visit_items AS (
    SELECT DISTINCT p.customer_id, p.order_date, p.product_id
    FROM purchases p JOIN menu m ON m.product_id = p.product_id
    WHERE p.order_date IS NOT NULL
),
total AS (SELECT COUNT(*) AS visits FROM (SELECT DISTINCT customer_id, order_date FROM visit_items)),
singles AS (SELECT product_id, COUNT(*) AS n FROM visit_items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
    FROM visit_items a JOIN visit_items b
      ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT p.product_a, p.product_b, p.n::BIGINT AS visits, p.n / t.visits AS support,
    p.n / sa.n AS confidence_a_b, p.n / sb.n AS confidence_b_a
FROM pairs p, total t
JOIN singles sa ON sa.product_id = p.product_a
JOIN singles sb ON sb.product_id = p.product_b
