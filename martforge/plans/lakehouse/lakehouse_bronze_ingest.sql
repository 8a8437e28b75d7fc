-- Rows in each bronze table after ingestion.
SELECT 'clients' AS table_name, count(*) AS row_count FROM retail_customers
UNION ALL SELECT 'produits', count(*) FROM retail_products
UNION ALL SELECT 'ventes', count(*) FROM retail_lines
