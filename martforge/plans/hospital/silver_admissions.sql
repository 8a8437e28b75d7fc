-- Stays with an entry time and no exit, or an exit at or after the entry.
SELECT id AS admission_id, patient_id, service_id, date_entree, date_sortie, score_gravite,
       trim(motif, ' ') AS motif_admission, cout_total,
       TIMESTAMP '2025-01-01 02:00:00' AS last_extracted_at
FROM admissions
WHERE date_entree IS NOT NULL AND (date_sortie IS NULL OR date_sortie >= date_entree)
