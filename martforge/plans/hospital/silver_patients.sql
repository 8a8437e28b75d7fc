-- Latest extracted row per patient, with both names present, names and insurer upper-cased.
WITH latest AS (
    SELECT * FROM patient_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC) = 1
)
SELECT id AS patient_id, upper(trim(nom, ' ')) AS nom, upper(trim(prenom, ' ')) AS prenom,
       date_naissance, trim(adresse, ' ') AS adresse, upper(trim(mutuelle, ' ')) AS mutuelle,
       telephone, email, date_creation, date_modification, _extracted_at AS last_extracted_at
FROM latest
WHERE nom IS NOT NULL AND prenom IS NOT NULL
