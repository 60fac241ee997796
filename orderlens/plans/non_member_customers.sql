-- non_member_customers: DuckDB statement of the result, over the raw tables.
SELECT customer_id, COUNT(*)::BIGINT AS purchase_rows
FROM purchases
WHERE customer_id NOT IN (SELECT customer_id FROM members WHERE join_date IS NOT NULL)
GROUP BY customer_id
