-- Completed order lines from 2023-01-01 per sale date, order country, category and segment.
SELECT CAST(o.created_at AS DATE) AS sale_date, o.country AS country_code,
       p.category AS product_category,
       CASE WHEN u.plan_type IN ('premium', 'enterprise') THEN 'Premium' ELSE 'Freemium' END AS customer_segment,
       count(DISTINCT o.id) AS total_orders,
       count(DISTINCT o.user_id) AS unique_customers,
       CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(i.line_total) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(i.line_total * 0.2) AS DECIMAL(22, 3)) AS total_margin,
       avg(CAST(o.total_amount AS DOUBLE)) AS avg_order_value,
       CAST(sum(i.line_total) AS DOUBLE) / count(DISTINCT o.id) AS revenue_per_order,
       CASE WHEN sum(i.line_total) = 0 THEN NULL
            ELSE CAST(sum(i.line_total * 0.2) AS DOUBLE) / CAST(sum(i.line_total) AS DOUBLE) END AS margin_rate
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.id
JOIN shop_products p ON p.id = i.product_id
JOIN shop_users u ON u.id = o.user_id
WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
  AND o.status IN ('paid', 'shipped', 'delivered')
GROUP BY ALL
