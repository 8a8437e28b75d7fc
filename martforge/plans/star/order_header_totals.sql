-- Order totals recomputed from distinct lines.
WITH lines AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
), lc AS (
    SELECT * FROM retail_customers
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY extract_date DESC) = 1
), dc AS (
    SELECT row_number() OVER (ORDER BY client_id) AS id_client_dim, client_id AS id_client_source,
           prenom || ' ' || nom AS nom_complet, email, ville
    FROM lc
), dp AS (
    SELECT row_number() OVER (ORDER BY produit_id) AS id_produit_dim, produit_id AS id_produit_source,
           nom_produit, categorie
    FROM retail_products
), dd AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id_date_dim, CAST(d AS DATE) AS date_complete,
           CAST(year(d) AS INTEGER) AS annee, CAST(quarter(d) AS INTEGER) AS trimestre,
           CAST(month(d) AS INTEGER) AS mois,
           ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
            'Octobre', 'Novembre', 'Décembre'][month(d)] AS nom_mois
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
), f AS (
    SELECT l.id_ligne AS id_vente, dc.id_client_dim, dp.id_produit_dim, dd.id_date_dim, l.quantite,
           l.prix_unitaire, CAST(l.quantite * l.prix_unitaire AS DECIMAL(21, 2)) AS montant_total
    FROM lines l
    LEFT JOIN dc ON dc.id_client_source = l.client_id
    LEFT JOIN dp ON dp.id_produit_source = l.produit_id
    LEFT JOIN dd ON dd.date_complete = CAST(l.date_vente AS DATE)
)
SELECT id_commande, count(*) AS nb_lignes,
       CAST(round(sum(quantite * prix_unitaire), 2) AS DECIMAL(22, 2)) AS montant_total
FROM lines GROUP BY id_commande
