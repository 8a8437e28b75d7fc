-- Rows deleted and remaining when inactive users go with their orders and order lines.
WITH du AS (SELECT id FROM shop_users WHERE is_active = false),
gone_orders AS (SELECT id FROM shop_orders WHERE user_id IN (SELECT id FROM du)),
di AS (SELECT count(*) AS n FROM shop_order_items WHERE order_id IN (SELECT id FROM gone_orders))
SELECT 'shop_users' AS table_name, (SELECT count(*) FROM shop_users WHERE is_active = false) AS rows_deleted,
       (SELECT count(*) FROM shop_users) - (SELECT count(*) FROM shop_users WHERE is_active = false) AS rows_remaining
UNION ALL
SELECT 'shop_orders', (SELECT count(*) FROM shop_orders WHERE user_id IN (SELECT id FROM du)),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM shop_orders WHERE user_id IN (SELECT id FROM du))
UNION ALL
SELECT 'shop_order_items', (SELECT n FROM di), (SELECT count(*) FROM shop_order_items) - (SELECT n FROM di)
