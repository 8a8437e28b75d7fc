-- One row per silver stay with its length in calendar days; open stays measured to 2025-01-01.
SELECT id AS hospitalisation_id, patient_id, service_id, date_entree, date_sortie,
       CAST(date_diff('day', CAST(date_entree AS DATE),
                      coalesce(CAST(date_sortie AS DATE), DATE '2025-01-01')) AS INTEGER) AS duree_sejour_jours,
       score_gravite, trim(motif, ' ') AS motif_admission, cout_total, 1 AS nb_admissions,
       TIMESTAMP '2025-01-01 02:00:00' AS date_load
FROM admissions
WHERE date_entree IS NOT NULL AND (date_sortie IS NULL OR date_sortie >= date_entree)
