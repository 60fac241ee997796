-- signups_per_week: DuckDB statement of the result, over the raw tables.
WITH d AS (SELECT (registration_date - DATE '2021-01-01') AS days FROM runners)
SELECT (CASE WHEN days >= 0 THEN days // 7 ELSE -((-days) // 7) END + 1)::INTEGER AS week,
    COUNT(*)::BIGINT AS signups
FROM d GROUP BY week
