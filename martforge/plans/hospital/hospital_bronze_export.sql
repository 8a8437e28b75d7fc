-- Rows written per table by the audited bronze export.
SELECT 'patients' AS table_name, count(*) AS row_count FROM patient_extracts
WHERE _extracted_at = (SELECT max(_extracted_at) FROM patient_extracts)
UNION ALL SELECT 'wards', count(*) FROM wards
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'drug_stocks', count(*) FROM drug_stocks
