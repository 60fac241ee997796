-- validate_purchases: DuckDB statement of the result, over the raw tables.
SELECT 'null_order_date' AS "check", COUNT(*) FILTER (WHERE order_date IS NULL)::BIGINT AS rows FROM purchases
UNION ALL
SELECT 'null_product_id', COUNT(*) FILTER (WHERE product_id IS NULL)::BIGINT FROM purchases
UNION ALL
SELECT 'unknown_product_id', COUNT(*)::BIGINT FROM purchases
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu)
UNION ALL
SELECT 'untidy_customer_id', COUNT(*)::BIGINT FROM purchases
WHERE regexp_matches(customer_id, '^\s|\s$|\p{Ll}')
UNION ALL
SELECT 'null_join_date', COUNT(*) FILTER (WHERE join_date IS NULL)::BIGINT FROM members
UNION ALL
SELECT 'repeated_member_row', (SELECT COUNT(*) FROM members) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM members))
