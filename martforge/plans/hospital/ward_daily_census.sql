-- Beds taken at the end of each day from 2023-01-01 to 2025-01-01, with the day's admissions and discharges.
WITH stays AS (
    SELECT service_id, CAST(date_entree AS DATE) AS entree, CAST(date_sortie AS DATE) AS sortie FROM admissions
    WHERE date_entree IS NOT NULL AND (date_sortie IS NULL OR date_sortie >= date_entree)
), days AS (SELECT CAST(unnest(range(DATE '2023-01-01', DATE '2025-01-02', INTERVAL 1 DAY)) AS DATE) AS date_jour),
counted AS (
    SELECT w.id AS service_id, w.capacite_lits, date_jour, count(*) FILTER (entree = date_jour) AS entrees,
           count(*) FILTER (sortie = date_jour) AS sorties,
           count(*) FILTER (entree <= date_jour AND (sortie IS NULL OR sortie > date_jour)) AS lits_occupes
    FROM wards w CROSS JOIN days LEFT JOIN stays s ON s.service_id = w.id GROUP BY ALL
)
SELECT service_id, date_jour, entrees, sorties, lits_occupes, CASE WHEN capacite_lits <> 0 THEN
           CAST(round(CAST(lits_occupes AS DECIMAL(38, 6)) * 100 / capacite_lits, 2) AS DECIMAL(38, 2)) END AS taux_occupation
FROM counted
