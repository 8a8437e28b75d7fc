-- Product dimension: every product with its sales over all order lines.
WITH s AS (
    SELECT product_id, sum(quantity) AS q, sum(line_total) AS r, count(DISTINCT order_id) AS n
    FROM shop_order_items
    GROUP BY product_id
)
SELECT p.id AS product_key, p.name AS product_name, p.description AS product_description,
       p.category AS product_category, p.merchant_id, p.price AS current_price,
       p.stock_quantity AS current_stock, p.created_at AS product_created_at,
       p.updated_at AS product_updated_at,
       CAST(coalesce(s.q, 0) AS BIGINT) AS total_quantity_sold,
       CAST(coalesce(s.r, 0) AS DECIMAL(20, 2)) AS total_revenue,
       coalesce(s.n, 0) AS total_orders,
       CASE WHEN s.product_id IS NULL THEN 'No Sales' ELSE 'Active' END AS product_status,
       TIMESTAMP '2025-01-01 02:00:00' AS _dbt_updated_at
FROM shop_products p
LEFT JOIN s ON s.product_id = p.id
