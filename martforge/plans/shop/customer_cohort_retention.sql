-- Customers by month of first purchase: how many buy in each later month, and their revenue.
WITH bought AS (
    SELECT o.user_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.line_total
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status IN ('paid', 'shipped', 'delivered') AND o.created_at >= TIMESTAMP '2023-01-01'
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM bought GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
active AS (
    SELECT cohort_month, month, count(DISTINCT user_id) AS active_customers, sum(line_total) AS revenue
    FROM bought JOIN cohorts USING (user_id) GROUP BY cohort_month, month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number, cohort_customers,
       active_customers, active_customers / cohort_customers AS retention_rate, CAST(revenue AS DECIMAL(20, 2)) AS revenue
FROM active JOIN sizes USING (cohort_month)
