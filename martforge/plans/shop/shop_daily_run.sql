-- Row counts of every table the shop's daily run publishes.
WITH fact AS (
    SELECT i.id, o.id AS order_id, o.user_id, i.product_id, o.created_at, o.country, o.status
    FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id
    WHERE o.created_at >= TIMESTAMP '2023-01-01 00:00:00'
), done AS (
    SELECT * FROM fact WHERE status IN ('paid', 'shipped', 'delivered')
)
SELECT 'stg_orders_clean' AS table_name, (SELECT count(*) FROM shop_orders WHERE total_amount > 0) AS row_count
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM shop_users)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM shop_products)
UNION ALL SELECT 'mart_sales_overview', (
    SELECT count(*) FROM (
        SELECT DISTINCT CAST(d.created_at AS DATE), d.country, p.category,
               CASE WHEN u.plan_type IN ('premium', 'enterprise') THEN 'Premium' ELSE 'Freemium' END
        FROM done d JOIN shop_products p ON p.id = d.product_id JOIN shop_users u ON u.id = d.user_id))
UNION ALL SELECT 'mart_customer_ltv', (
    SELECT count(DISTINCT d.user_id) FROM done d JOIN shop_users u ON u.id = d.user_id)
UNION ALL SELECT 'mart_product_performance', (
    SELECT count(DISTINCT d.product_id) FROM done d JOIN shop_products p ON p.id = d.product_id)
UNION ALL SELECT 'shop_source_tests', 13
