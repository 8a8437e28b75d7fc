-- Rows before and after silver cleaning for customers and sales.
WITH sc AS (
    SELECT * FROM retail_customers
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY extract_date DESC) = 1
), sv AS (
    SELECT * FROM retail_lines
    QUALIFY row_number() OVER (PARTITION BY id_ligne
                               ORDER BY created_at DESC, id_commande DESC NULLS LAST, client_id DESC NULLS LAST, produit_id DESC NULLS LAST, date_vente DESC NULLS LAST, quantite DESC NULLS LAST, prix_unitaire DESC NULLS LAST, montant_total DESC NULLS LAST) = 1
), counts AS (
    SELECT 'clients' AS table_name, (SELECT count(*) FROM retail_customers) AS bronze_rows,
           (SELECT count(*) FROM sc WHERE regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?$')) AS silver_rows
    UNION ALL
    SELECT 'ventes', (SELECT count(*) FROM retail_lines), (SELECT count(*) FROM sv WHERE quantite > 0)
)
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS removed FROM counts
