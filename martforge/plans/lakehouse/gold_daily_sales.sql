-- Sales count, revenue and mean sale amount per sale date over silver sales.
WITH v AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
)
SELECT CAST(date_vente AS DATE) AS date, count(*) AS nb_ventes,
       CAST(sum(montant_total) AS DECIMAL(20, 2)) AS ca_total,
       round(avg(CAST(montant_total AS DOUBLE)), 6) AS panier_moyen
FROM v
WHERE quantite > 0
GROUP BY 1
ORDER BY 1 NULLS FIRST
