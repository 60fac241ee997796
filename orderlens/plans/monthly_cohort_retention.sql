-- monthly_cohort_retention: DuckDB statement of the result, over the raw tables.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM purchases WHERE order_date IS NOT NULL
),
cohort AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
    (12 * (year(a.month) - year(c.cohort_month)) + month(a.month) - month(c.cohort_month))::INTEGER AS months_since,
    COUNT(*)::BIGINT AS active_customers, s.cohort_size::BIGINT AS cohort_size,
    COUNT(*) / s.cohort_size AS retention
FROM active a JOIN cohort c ON a.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
