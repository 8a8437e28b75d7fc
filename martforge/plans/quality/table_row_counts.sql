-- One row count per source table.
SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL
SELECT 'shop_products' AS table_name, count(*) AS row_count FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'shop_order_items' AS table_name, count(*) AS row_count FROM shop_order_items
UNION ALL
SELECT 'shop_events' AS table_name, count(*) AS row_count FROM shop_events
UNION ALL
SELECT 'wards' AS table_name, count(*) AS row_count FROM wards
UNION ALL
SELECT 'patient_extracts' AS table_name, count(*) AS row_count FROM patient_extracts
UNION ALL
SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL
SELECT 'drug_stocks' AS table_name, count(*) AS row_count FROM drug_stocks
UNION ALL
SELECT 'retail_customers' AS table_name, count(*) AS row_count FROM retail_customers
UNION ALL
SELECT 'retail_products' AS table_name, count(*) AS row_count FROM retail_products
UNION ALL
SELECT 'retail_lines' AS table_name, count(*) AS row_count FROM retail_lines
