-- Non-negative drug stocks, names normalised, flagged when strictly below the threshold.
SELECT id AS stock_id, upper(trim(nom_medicament, ' ')) AS nom_medicament, quantite AS quantite_stock,
       seuil_alerte, prix_unitaire, date_peremption, upper(trim(fournisseur, ' ')) AS fournisseur,
       date_derniere_commande, coalesce(quantite < seuil_alerte, false) AS alerte_stock_faible,
       TIMESTAMP '2025-01-01 02:00:00' AS last_extracted_at
FROM drug_stocks
WHERE quantite >= 0
