WITH visits AS (
    SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL
), waits AS (
    SELECT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = v.customer_id AND m.join_date <= v.order_date) AS is_member,
        LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS back_on,
        (COALESCE(back_on, (SELECT MAX(order_date) FROM purchases)) - order_date)::INT AS days
    FROM visits v
), counts AS (
    SELECT e.is_member, e.days,
        (SELECT COUNT(*) FROM waits w WHERE w.is_member = e.is_member AND w.days >= e.days) AS at_risk, e.returned
    FROM (SELECT is_member, days, COUNT(*) AS returned FROM waits WHERE back_on IS NOT NULL GROUP BY ALL) e
)
SELECT is_member, days, at_risk, returned,
       PRODUCT(1 - returned / at_risk) OVER (PARTITION BY is_member ORDER BY days) AS still_away
FROM counts
