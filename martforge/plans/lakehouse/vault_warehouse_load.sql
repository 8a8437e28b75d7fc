-- Rows of the vault's six tables after all loads, and rows whose hash key the table they refer to lacks.
WITH sales AS (
    SELECT * FROM retail_lines QUALIFY row_number() OVER (
        PARTITION BY id_ligne ORDER BY created_at DESC, client_id DESC NULLS LAST, produit_id DESC NULLS LAST) = 1
), link AS (SELECT * FROM sales WHERE client_id IS NOT NULL AND produit_id IS NOT NULL),
versions AS (
    SELECT client_id, lag(extract_date) OVER w IS NULL
           OR nom IS DISTINCT FROM lag(nom) OVER w OR prenom IS DISTINCT FROM lag(prenom) OVER w
           OR email IS DISTINCT FROM lag(email) OVER w OR ville IS DISTINCT FROM lag(ville) OVER w
           OR segment IS DISTINCT FROM lag(segment) OVER w AS opens
    FROM retail_customers WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
)
SELECT 'hub_client' AS table_name, count(DISTINCT client_id) AS row_count, 0 AS orphan_rows FROM retail_customers
UNION ALL SELECT 'hub_produit', count(DISTINCT produit_id), 0 FROM retail_products
UNION ALL SELECT 'link_vente', count(*), count(*) FILTER (client_id NOT IN (SELECT client_id FROM retail_customers)
    OR produit_id NOT IN (SELECT produit_id FROM retail_products)) FROM link
UNION ALL SELECT 'sat_client', count(*), 0 FROM versions WHERE opens
UNION ALL SELECT 'sat_produit', count(*), 0 FROM retail_products
UNION ALL SELECT 'sat_vente', count(*), count(*) FILTER (client_id IS NULL OR produit_id IS NULL) FROM sales
