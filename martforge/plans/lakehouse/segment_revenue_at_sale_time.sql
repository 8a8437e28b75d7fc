-- Revenue per month and the segment each customer had on the day of the sale.
WITH sales AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne ORDER BY created_at DESC, date_vente DESC NULLS LAST,
        client_id DESC NULLS LAST, quantite DESC, montant_total DESC) = 1
), marked AS (
    SELECT *, lag(extract_date) OVER w IS NULL OR email IS DISTINCT FROM lag(email) OVER w
           OR ville IS DISTINCT FROM lag(ville) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w AS opens
    FROM retail_customers WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
), versions AS (
    SELECT client_id, segment, extract_date AS start, lead(extract_date) OVER (PARTITION BY client_id ORDER BY extract_date) AS stop
    FROM marked WHERE opens
)
SELECT strftime(s.date_vente, '%Y-%m') AS mois_vente, v.segment, count(*) AS nb_ventes,
       CAST(sum(s.montant_total) AS DECIMAL(20, 2)) AS ca_total
FROM sales s LEFT JOIN versions v ON v.client_id = s.client_id AND CAST(s.date_vente AS DATE) >= v.start
     AND (v.stop IS NULL OR CAST(s.date_vente AS DATE) < v.stop)
WHERE s.quantite > 0
GROUP BY ALL
