WITH counted AS (
    SELECT customer_id, order_date, price, DATE_TRUNC('month', order_date)::DATE AS month
    FROM purchases JOIN menu USING (product_id) WHERE order_date IS NOT NULL
), joined AS (
    SELECT customer_id, MIN(join_date) AS join_date FROM members WHERE join_date IS NOT NULL GROUP BY 1
), months AS (
    SELECT m::DATE AS m FROM (SELECT UNNEST(GENERATE_SERIES(MIN(month) + INTERVAL 3 MONTH, MAX(month) - INTERVAL 3 MONTH,
                                                            INTERVAL 1 MONTH)) AS m FROM counted)
), known AS (
    SELECT m, customer_id, join_date,
        COUNT(DISTINCT order_date) FILTER (month < m AND month >= m - INTERVAL 3 MONTH) AS activity,
        COALESCE(SUM(price) FILTER (month > m AND month <= m + INTERVAL 3 MONTH), 0) AS spend
    FROM months CROSS JOIN counted LEFT JOIN joined USING (customer_id) GROUP BY ALL
), never_joined AS (
    SELECT m, activity, AVG(spend) AS similar_spend FROM known WHERE join_date IS NULL AND activity > 0 GROUP BY ALL
)
SELECT m AS join_month, COUNT(*) AS members, AVG(spend) AS member_spend, AVG(similar_spend) AS similar_spend,
       AVG(spend) - AVG(similar_spend) AS effect
FROM known JOIN never_joined USING (m, activity) WHERE DATE_TRUNC('month', join_date) = m GROUP BY m
