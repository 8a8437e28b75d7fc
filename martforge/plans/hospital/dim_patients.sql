-- Patient dimension: every snapshot version with bounds and a current-version flag.
WITH loads AS (
    SELECT t, lag(t) OVER (ORDER BY t) AS prev_load, lead(t) OVER (ORDER BY t) AS next_load
    FROM (SELECT DISTINCT _extracted_at AS t FROM patient_extracts)
), rows AS (
    SELECT DISTINCT id AS patient_id, upper(trim(nom, ' ')) AS nom, upper(trim(prenom, ' ')) AS prenom,
           date_naissance, trim(adresse, ' ') AS adresse, upper(trim(mutuelle, ' ')) AS mutuelle,
           telephone, email, date_creation, date_modification, _extracted_at AS last_extracted_at
    FROM patient_extracts
    WHERE nom IS NOT NULL AND prenom IS NOT NULL
), marked AS (
    SELECT r.*, l.next_load,
           CASE WHEN lag(r.last_extracted_at) OVER w IS NULL
                  OR lag(r.last_extracted_at) OVER w IS DISTINCT FROM l.prev_load
                  OR r.adresse IS DISTINCT FROM lag(r.adresse) OVER w
                  OR r.mutuelle IS DISTINCT FROM lag(r.mutuelle) OVER w
                THEN 1 ELSE 0 END AS opens
    FROM rows r JOIN loads l ON l.t = r.last_extracted_at
    WINDOW w AS (PARTITION BY r.patient_id ORDER BY r.last_extracted_at)
), runs AS (
    SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY last_extracted_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
), ends AS (
    SELECT *, last_value(next_load) OVER (PARTITION BY patient_id, run ORDER BY last_extracted_at
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS run_end
    FROM runs
)
SELECT patient_id, nom, prenom, date_naissance, adresse, mutuelle, telephone, email, date_creation,
       date_modification,
       md5(CAST(patient_id AS VARCHAR) || '||' || strftime(last_extracted_at, '%Y-%m-%d %H:%M:%S.%f')) AS version_id,
       last_extracted_at AS dbt_valid_from, run_end AS dbt_valid_to,
       run_end IS NULL AS est_version_courante,
       TIMESTAMP '2025-01-01 02:00:00' AS date_load
FROM ends
WHERE opens = 1
