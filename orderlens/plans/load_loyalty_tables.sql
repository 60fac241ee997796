-- load_loyalty_tables: DuckDB statement of the result, over the raw tables.
SELECT 'purchases' AS table_name, COUNT(*)::BIGINT AS row_count FROM purchases
UNION ALL SELECT 'menu', COUNT(*)::BIGINT FROM menu
UNION ALL SELECT 'members', COUNT(*)::BIGINT FROM members
