-- Wards renamed, ward and head names trimmed and upper-cased.
SELECT id AS service_id, upper(trim(nom_service, ' ')) AS nom_service, capacite_lits,
       upper(trim(responsable, ' ')) AS responsable, etage, date_creation,
       TIMESTAMP '2025-01-01 02:00:00' AS last_extracted_at
FROM wards
