-- Dated SCD2 customer dimension after every extract, tracking e-mail, city and segment.
WITH marked AS (
    SELECT *,
           lag(extract_date) OVER w IS NULL
           OR email IS DISTINCT FROM lag(email) OVER w
           OR ville IS DISTINCT FROM lag(ville) OVER w
           OR segment IS DISTINCT FROM lag(segment) OVER w AS opens
    FROM retail_customers
    WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
), v AS (
    SELECT client_id, nom, prenom, email, ville, segment, extract_date AS date_debut,
           lead(extract_date) OVER (PARTITION BY client_id ORDER BY extract_date) AS next_start,
           row_number() OVER (PARTITION BY client_id ORDER BY extract_date) AS version
    FROM marked WHERE opens
)
SELECT row_number() OVER (ORDER BY date_debut, client_id) AS client_key, client_id, nom, prenom, email,
       ville, segment, date_debut, CAST(next_start - INTERVAL 1 DAY AS DATE) AS date_fin,
       next_start IS NULL AS est_courant, CAST(version AS INTEGER) AS version,
       CAST(date_debut AS TIMESTAMP) AS date_chargement
FROM v
