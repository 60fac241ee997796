-- load_ratings_quarantine: DuckDB statement of the result, over the raw tables.
SELECT order_id, runner_id, rating FROM runner_ratings WHERE rating IS NULL OR rating BETWEEN 1 AND 5
