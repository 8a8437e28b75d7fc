-- Repeated values of each table's declared key.
SELECT 'shop_order_items' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM shop_order_items
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_events' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences FROM shop_events
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'retail_lines' AS table_name, CAST(id_ligne AS VARCHAR) AS key_value, count(*) AS occurrences FROM retail_lines
WHERE id_ligne IS NOT NULL GROUP BY id_ligne HAVING count(*) > 1
UNION ALL
SELECT 'retail_customers' AS table_name, CAST(client_id AS VARCHAR) || '|' || CAST(extract_date AS VARCHAR) AS key_value, count(*) AS occurrences FROM retail_customers
WHERE client_id IS NOT NULL AND extract_date IS NOT NULL GROUP BY client_id, extract_date HAVING count(*) > 1
UNION ALL
SELECT 'patient_extracts' AS table_name, CAST(id AS VARCHAR) || '|' || CAST(_extracted_at AS VARCHAR) AS key_value, count(*) AS occurrences FROM patient_extracts
WHERE id IS NOT NULL AND _extracted_at IS NOT NULL GROUP BY id, _extracted_at HAVING count(*) > 1
