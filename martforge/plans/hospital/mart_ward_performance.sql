-- Discharges by ward and month, and those followed by another stay of the patient within 30 days.
WITH stays AS (
    SELECT * FROM admissions WHERE date_entree IS NOT NULL AND (date_sortie IS NULL OR date_sortie >= date_entree)
), exits AS (
    SELECT *, EXISTS (SELECT 1 FROM stays n WHERE n.patient_id = s.patient_id AND n.id <> s.id
                      AND n.date_entree BETWEEN s.date_sortie AND s.date_sortie + INTERVAL 30 DAY) AS again
    FROM stays s WHERE date_sortie IS NOT NULL
)
SELECT service_id, CAST(date_trunc('month', date_sortie) AS DATE) AS mois_sortie, count(*) AS nb_sorties,
       avg(date_diff('day', CAST(date_entree AS DATE), CAST(date_sortie AS DATE))) AS duree_moyenne,
       CAST(sum(cout_total) AS DECIMAL(20, 2)) AS cout_total, count(*) FILTER (again) AS nb_readmissions,
       count(*) FILTER (again) / count(*) AS taux_readmission
FROM exits GROUP BY ALL
