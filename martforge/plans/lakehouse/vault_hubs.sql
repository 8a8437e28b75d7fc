-- Customer and product hubs keyed by the MD5 of the business id.
SELECT 'client' AS hub, md5(CAST(client_id AS VARCHAR)) AS hash_key, client_id AS business_id,
       CAST(min(extract_date) AS TIMESTAMP) AS load_date, 'OLTP' AS record_source
FROM retail_customers WHERE client_id IS NOT NULL GROUP BY client_id
UNION ALL
SELECT 'produit', md5(CAST(produit_id AS VARCHAR)), produit_id, TIMESTAMP '2025-01-01 02:00:00', 'OLTP'
FROM retail_products WHERE produit_id IS NOT NULL GROUP BY produit_id
