-- Rows breaking a declared check rule; a rule evaluating to NULL passes.
SELECT 'wards' AS table_name, id AS row_id, 'beds_positive' AS rule_name FROM wards
WHERE NOT coalesce(capacite_lits > 0, true)
UNION ALL
SELECT 'admissions', id, 'severity_range' FROM admissions
WHERE NOT coalesce(score_gravite BETWEEN 1 AND 10, true)
UNION ALL
SELECT 'admissions', id, 'exit_after_entry' FROM admissions
WHERE NOT coalesce(date_sortie IS NULL OR date_sortie > date_entree, true)
UNION ALL
SELECT 'drug_stocks', id, 'stock_non_negative' FROM drug_stocks WHERE NOT coalesce(quantite >= 0, true)
UNION ALL
SELECT 'drug_stocks', id, 'threshold_non_negative' FROM drug_stocks WHERE NOT coalesce(seuil_alerte >= 0, true)
UNION ALL
SELECT 'drug_stocks', id, 'price_non_negative' FROM drug_stocks WHERE NOT coalesce(prix_unitaire >= 0, true)
