-- Ward dimension from silver wards.
SELECT id AS service_id, upper(trim(nom_service, ' ')) AS nom_service, capacite_lits,
       upper(trim(responsable, ' ')) AS responsable, etage,
       TIMESTAMP '2025-01-01 02:00:00' AS date_load
FROM wards
