-- Latest copy of each sale line, positive quantities only, with the sale month.
WITH latest AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
)
SELECT id_ligne AS vente_id, client_id, produit_id, date_vente, quantite, montant_total, created_at,
       strftime(date_vente, '%Y-%m') AS mois_vente
FROM latest
WHERE quantite > 0
