-- Recency, frequency and monetary figures per customer over completed lines from 2023-01-01.
SELECT o.user_id AS customer_key, max(o.created_at) AS last_order_date,
       CAST(date_diff('day', CAST(max(o.created_at) AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_last_order,
       count(DISTINCT o.id) AS total_orders,
       CAST(date_diff('day', CAST(min(o.created_at) AS DATE), CAST(max(o.created_at) AS DATE)) AS INTEGER) AS customer_lifespan_days,
       CAST(sum(i.line_total) AS DECIMAL(20, 2)) AS lifetime_value,
       avg(CAST(o.total_amount AS DOUBLE)) AS avg_order_value,
       min(o.created_at) AS first_order_date
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.id
WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
  AND o.status IN ('paid', 'shipped', 'delivered')
GROUP BY o.user_id
