-- Rows written per table by the dated CSV snapshot export.
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
