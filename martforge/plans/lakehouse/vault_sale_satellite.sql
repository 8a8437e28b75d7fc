-- Sale satellite: one version per sale line for this load.
WITH l AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
)
SELECT md5(CAST(id_ligne AS VARCHAR) || '||' || coalesce(CAST(client_id AS VARCHAR), '') || '||'
           || coalesce(CAST(produit_id AS VARCHAR), '')) AS vente_hash_key,
       TIMESTAMP '2025-01-01 02:00:00' AS load_date, date_vente, quantite, montant_total,
       CAST(NULL AS TIMESTAMP) AS load_end_date, 'OLTP' AS record_source,
       md5(concat_ws('||',
           coalesce(CAST(date_vente AS VARCHAR), '\N'),
           coalesce(CAST(quantite AS VARCHAR), '\N'),
           coalesce(CAST(montant_total AS VARCHAR), '\N'))) AS hash_diff
FROM l
