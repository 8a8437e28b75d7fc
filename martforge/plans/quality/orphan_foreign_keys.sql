-- Child rows whose foreign key has no parent row.
SELECT 'shop_orders.user_id' AS relationship, c.id AS child_id, c.user_id AS missing_value FROM shop_orders c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.id = c.user_id)
UNION ALL
SELECT 'shop_order_items.order_id' AS relationship, c.id AS child_id, c.order_id AS missing_value FROM shop_order_items c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)
UNION ALL
SELECT 'shop_order_items.product_id' AS relationship, c.id AS child_id, c.product_id AS missing_value FROM shop_order_items c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = c.product_id)
UNION ALL
SELECT 'admissions.patient_id' AS relationship, c.id AS child_id, c.patient_id AS missing_value FROM admissions c
WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_extracts p WHERE p.id = c.patient_id)
UNION ALL
SELECT 'admissions.service_id' AS relationship, c.id AS child_id, c.service_id AS missing_value FROM admissions c
WHERE c.service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wards p WHERE p.id = c.service_id)
UNION ALL
SELECT 'retail_lines.client_id' AS relationship, c.id_ligne AS child_id, c.client_id AS missing_value FROM retail_lines c
WHERE c.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_customers p WHERE p.client_id = c.client_id)
UNION ALL
SELECT 'retail_lines.produit_id' AS relationship, c.id_ligne AS child_id, c.produit_id AS missing_value FROM retail_lines c
WHERE c.produit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_products p WHERE p.produit_id = c.produit_id)
