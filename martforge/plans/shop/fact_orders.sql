-- Line-grain order fact: order lines with their order header, from 2023-01-01 on.
SELECT i.id AS order_item_key, o.id AS order_key, o.user_id AS customer_key,
       i.product_id AS product_key, CAST(o.created_at AS DATE) AS date_key,
       o.status AS order_status, o.country AS country_code, o.payment_method,
       o.created_at AS order_timestamp, i.quantity AS quantity_sold, i.unit_price,
       i.line_total AS line_revenue, o.total_amount AS order_total,
       CAST(i.line_total * 0.2 AS DECIMAL(12, 3)) AS estimated_margin,
       CASE WHEN o.status IN ('paid', 'shipped', 'delivered') THEN 1 ELSE 0 END AS is_completed,
       CASE WHEN o.status = 'cancelled' THEN 1 ELSE 0 END AS is_cancelled
FROM shop_order_items i
JOIN shop_orders o ON i.order_id = o.id
WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
