-- Sales figures per product over completed lines from 2023-01-01.
SELECT p.id AS product_key, p.name AS product_name, p.category AS product_category,
       count(DISTINCT o.id) AS total_orders,
       CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(i.line_total) AS DECIMAL(20, 2)) AS total_revenue,
       avg(CAST(i.unit_price AS DOUBLE)) AS avg_unit_price,
       CAST(sum(i.line_total * 0.2) AS DECIMAL(22, 3)) AS total_margin,
       CASE WHEN sum(i.line_total) = 0 THEN NULL
            ELSE CAST(sum(i.line_total * 0.2) AS DOUBLE) / CAST(sum(i.line_total) AS DOUBLE) END AS margin_rate,
       min(o.created_at) AS first_sale_date, max(o.created_at) AS last_sale_date
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.id
JOIN shop_products p ON p.id = i.product_id
WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
  AND o.status IN ('paid', 'shipped', 'delivered')
GROUP BY p.id, p.name, p.category
