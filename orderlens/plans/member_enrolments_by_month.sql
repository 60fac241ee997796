-- member_enrolments_by_month: DuckDB statement of the result, over the raw tables.
SELECT date_trunc('month', join_date)::DATE AS join_month, COUNT(DISTINCT customer_id)::BIGINT AS new_members
FROM members WHERE join_date IS NOT NULL
GROUP BY join_month
