-- Rows missing a required value, one row per missing column.
SELECT 'shop_users' AS table_name, id AS row_id, 'id' AS column_name FROM shop_users WHERE id IS NULL
UNION ALL
SELECT 'shop_users' AS table_name, id AS row_id, 'email' AS column_name FROM shop_users WHERE email IS NULL
UNION ALL
SELECT 'shop_products' AS table_name, id AS row_id, 'id' AS column_name FROM shop_products WHERE id IS NULL
UNION ALL
SELECT 'shop_products' AS table_name, id AS row_id, 'merchant_id' AS column_name FROM shop_products WHERE merchant_id IS NULL
UNION ALL
SELECT 'shop_products' AS table_name, id AS row_id, 'name' AS column_name FROM shop_products WHERE name IS NULL
UNION ALL
SELECT 'shop_products' AS table_name, id AS row_id, 'price' AS column_name FROM shop_products WHERE price IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id AS row_id, 'id' AS column_name FROM shop_orders WHERE id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id AS row_id, 'user_id' AS column_name FROM shop_orders WHERE user_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id AS row_id, 'total_amount' AS column_name FROM shop_orders WHERE total_amount IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'id' AS column_name FROM shop_order_items WHERE id IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'order_id' AS column_name FROM shop_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'product_id' AS column_name FROM shop_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'quantity' AS column_name FROM shop_order_items WHERE quantity IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'unit_price' AS column_name FROM shop_order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'shop_order_items' AS table_name, id AS row_id, 'line_total' AS column_name FROM shop_order_items WHERE line_total IS NULL
UNION ALL
SELECT 'shop_events' AS table_name, id AS row_id, 'id' AS column_name FROM shop_events WHERE id IS NULL
UNION ALL
SELECT 'shop_events' AS table_name, id AS row_id, 'event_type' AS column_name FROM shop_events WHERE event_type IS NULL
UNION ALL
SELECT 'wards' AS table_name, id AS row_id, 'id' AS column_name FROM wards WHERE id IS NULL
UNION ALL
SELECT 'wards' AS table_name, id AS row_id, 'nom_service' AS column_name FROM wards WHERE nom_service IS NULL
UNION ALL
SELECT 'wards' AS table_name, id AS row_id, 'capacite_lits' AS column_name FROM wards WHERE capacite_lits IS NULL
UNION ALL
SELECT 'patient_extracts' AS table_name, id AS row_id, 'id' AS column_name FROM patient_extracts WHERE id IS NULL
UNION ALL
SELECT 'patient_extracts' AS table_name, id AS row_id, 'nom' AS column_name FROM patient_extracts WHERE nom IS NULL
UNION ALL
SELECT 'patient_extracts' AS table_name, id AS row_id, 'prenom' AS column_name FROM patient_extracts WHERE prenom IS NULL
UNION ALL
SELECT 'patient_extracts' AS table_name, id AS row_id, 'date_naissance' AS column_name FROM patient_extracts WHERE date_naissance IS NULL
UNION ALL
SELECT 'admissions' AS table_name, id AS row_id, 'id' AS column_name FROM admissions WHERE id IS NULL
UNION ALL
SELECT 'admissions' AS table_name, id AS row_id, 'patient_id' AS column_name FROM admissions WHERE patient_id IS NULL
UNION ALL
SELECT 'admissions' AS table_name, id AS row_id, 'service_id' AS column_name FROM admissions WHERE service_id IS NULL
UNION ALL
SELECT 'admissions' AS table_name, id AS row_id, 'date_entree' AS column_name FROM admissions WHERE date_entree IS NULL
UNION ALL
SELECT 'drug_stocks' AS table_name, id AS row_id, 'id' AS column_name FROM drug_stocks WHERE id IS NULL
UNION ALL
SELECT 'drug_stocks' AS table_name, id AS row_id, 'nom_medicament' AS column_name FROM drug_stocks WHERE nom_medicament IS NULL
UNION ALL
SELECT 'drug_stocks' AS table_name, id AS row_id, 'quantite' AS column_name FROM drug_stocks WHERE quantite IS NULL
UNION ALL
SELECT 'drug_stocks' AS table_name, id AS row_id, 'seuil_alerte' AS column_name FROM drug_stocks WHERE seuil_alerte IS NULL
UNION ALL
SELECT 'drug_stocks' AS table_name, id AS row_id, 'prix_unitaire' AS column_name FROM drug_stocks WHERE prix_unitaire IS NULL
UNION ALL
SELECT 'retail_customers' AS table_name, client_id AS row_id, 'client_id' AS column_name FROM retail_customers WHERE client_id IS NULL
UNION ALL
SELECT 'retail_customers' AS table_name, client_id AS row_id, 'nom' AS column_name FROM retail_customers WHERE nom IS NULL
UNION ALL
SELECT 'retail_customers' AS table_name, client_id AS row_id, 'prenom' AS column_name FROM retail_customers WHERE prenom IS NULL
UNION ALL
SELECT 'retail_customers' AS table_name, client_id AS row_id, 'email' AS column_name FROM retail_customers WHERE email IS NULL
UNION ALL
SELECT 'retail_products' AS table_name, produit_id AS row_id, 'produit_id' AS column_name FROM retail_products WHERE produit_id IS NULL
UNION ALL
SELECT 'retail_products' AS table_name, produit_id AS row_id, 'nom_produit' AS column_name FROM retail_products WHERE nom_produit IS NULL
UNION ALL
SELECT 'retail_products' AS table_name, produit_id AS row_id, 'prix_unitaire' AS column_name FROM retail_products WHERE prix_unitaire IS NULL
UNION ALL
SELECT 'retail_lines' AS table_name, id_ligne AS row_id, 'id_ligne' AS column_name FROM retail_lines WHERE id_ligne IS NULL
UNION ALL
SELECT 'retail_lines' AS table_name, id_ligne AS row_id, 'quantite' AS column_name FROM retail_lines WHERE quantite IS NULL
UNION ALL
SELECT 'retail_lines' AS table_name, id_ligne AS row_id, 'montant_total' AS column_name FROM retail_lines WHERE montant_total IS NULL
