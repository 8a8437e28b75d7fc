-- Customer satellite: a version whenever any descriptive attribute changes between extracts.
WITH marked AS (
    SELECT md5(CAST(client_id AS VARCHAR)) AS client_hash_key, CAST(extract_date AS TIMESTAMP) AS load_date,
           nom, prenom, email, ville, segment,
           lag(extract_date) OVER w IS NULL
           OR nom IS DISTINCT FROM lag(nom) OVER w OR prenom IS DISTINCT FROM lag(prenom) OVER w
           OR email IS DISTINCT FROM lag(email) OVER w OR ville IS DISTINCT FROM lag(ville) OVER w
           OR segment IS DISTINCT FROM lag(segment) OVER w AS opens
    FROM retail_customers
    WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
)
SELECT client_hash_key, load_date, nom, prenom, email, ville, segment,
       lead(load_date) OVER (PARTITION BY client_hash_key ORDER BY load_date) AS load_end_date,
       'OLTP' AS record_source,
       md5(concat_ws('||',
           coalesce(replace(replace(nom, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(prenom, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(email, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(ville, '\', '\\'), '|', '\|'), '\N'),
           coalesce(replace(replace(segment, '\', '\\'), '|', '\|'), '\N'))) AS hash_diff
FROM marked WHERE opens
