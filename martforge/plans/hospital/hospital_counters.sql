-- Headline counts: patients in the latest extract, stays, open stays, drugs on alert.
SELECT (SELECT count(DISTINCT id) FROM patient_extracts
        WHERE _extracted_at = (SELECT max(_extracted_at) FROM patient_extracts)) AS nb_patients,
       (SELECT count(*) FROM admissions) AS nb_admissions,
       (SELECT count(*) FROM admissions WHERE date_sortie IS NULL) AS nb_sejours_en_cours,
       (SELECT count(*) FROM drug_stocks WHERE quantite <= seuil_alerte) AS nb_alertes_stock
