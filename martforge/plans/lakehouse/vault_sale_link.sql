-- One link row per sale line with both customer and product known (latest such copy).
WITH l AS (
    SELECT * FROM retail_lines
    WHERE client_id IS NOT NULL AND produit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
)
SELECT md5(CAST(id_ligne AS VARCHAR) || '||' || CAST(client_id AS VARCHAR) || '||' || CAST(produit_id AS VARCHAR)) AS vente_hash_key,
       md5(CAST(client_id AS VARCHAR)) AS client_hash_key, md5(CAST(produit_id AS VARCHAR)) AS produit_hash_key,
       id_ligne AS vente_id, TIMESTAMP '2025-01-01 02:00:00' AS load_date, 'OLTP' AS record_source
FROM l
