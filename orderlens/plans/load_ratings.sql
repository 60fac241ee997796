-- load_ratings: DuckDB statement of the result, over the raw tables.
SELECT order_id, runner_id, rating FROM runner_ratings
WHERE NOT EXISTS (SELECT 1 FROM runner_ratings WHERE rating NOT BETWEEN 1 AND 5)
