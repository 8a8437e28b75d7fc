-- Product satellite: one version per product for this load.
SELECT md5(CAST(produit_id AS VARCHAR)) AS produit_hash_key, TIMESTAMP '2025-01-01 02:00:00' AS load_date,
       nom_produit, categorie, prix_unitaire, cout_achat, CAST(NULL AS TIMESTAMP) AS load_end_date,
       'OLTP' AS record_source,
       md5(concat_ws('||',
           coalesce(replace(replace(nom_produit, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(categorie, '\', '\\'), '|', '\|'), '\N'),
           coalesce(CAST(prix_unitaire AS VARCHAR), '\N'),
           coalesce(CAST(cout_achat AS VARCHAR), '\N'))) AS hash_diff
FROM retail_products
