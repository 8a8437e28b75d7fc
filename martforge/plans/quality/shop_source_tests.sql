-- Failing-row count and status of each declared shop source test.
WITH t AS (
SELECT 'unique_shop_users_id' AS test_name, 'shop_users' AS table_name, 'id' AS column_name, 'unique' AS kind, (SELECT count(*) FROM (SELECT id FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_shop_users_id' AS test_name, 'shop_users' AS table_name, 'id' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_users WHERE id IS NULL) AS failures
UNION ALL
SELECT 'unique_shop_users_email' AS test_name, 'shop_users' AS table_name, 'email' AS column_name, 'unique' AS kind, (SELECT count(*) FROM (SELECT email FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_shop_users_email' AS test_name, 'shop_users' AS table_name, 'email' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_users WHERE email IS NULL) AS failures
UNION ALL
SELECT 'unique_shop_products_id' AS test_name, 'shop_products' AS table_name, 'id' AS column_name, 'unique' AS kind, (SELECT count(*) FROM (SELECT id FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_shop_products_id' AS test_name, 'shop_products' AS table_name, 'id' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_products WHERE id IS NULL) AS failures
UNION ALL
SELECT 'unique_shop_orders_id' AS test_name, 'shop_orders' AS table_name, 'id' AS column_name, 'unique' AS kind, (SELECT count(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_shop_orders_id' AS test_name, 'shop_orders' AS table_name, 'id' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_orders WHERE id IS NULL) AS failures
UNION ALL
SELECT 'unique_shop_order_items_id' AS test_name, 'shop_order_items' AS table_name, 'id' AS column_name, 'unique' AS kind, (SELECT count(*) FROM (SELECT id FROM shop_order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'not_null_shop_order_items_id' AS test_name, 'shop_order_items' AS table_name, 'id' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_order_items WHERE id IS NULL) AS failures
UNION ALL
SELECT 'not_null_shop_orders_user_id' AS test_name, 'shop_orders' AS table_name, 'user_id' AS column_name, 'not_null' AS kind, (SELECT count(*) FROM shop_orders WHERE user_id IS NULL) AS failures
UNION ALL
SELECT 'relationships_shop_orders_user_id' AS test_name, 'shop_orders' AS table_name, 'user_id' AS column_name, 'relationships' AS kind, (SELECT count(*) FROM shop_orders c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.id = c.user_id)) AS failures
UNION ALL
SELECT 'relationships_shop_order_items_order_id' AS test_name, 'shop_order_items' AS table_name, 'order_id' AS column_name, 'relationships' AS kind, (SELECT count(*) FROM shop_order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)) AS failures
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM t
