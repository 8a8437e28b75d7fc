-- Per extract: rows new, changed and unchanged against the dimension state before it.
WITH l AS (
    SELECT extract_date,
           CASE WHEN lag(extract_date) OVER w IS NULL THEN 'new'
                WHEN email IS DISTINCT FROM lag(email) OVER w
                  OR ville IS DISTINCT FROM lag(ville) OVER w
                  OR segment IS DISTINCT FROM lag(segment) OVER w THEN 'changed'
                ELSE 'unchanged' END AS change_type
    FROM retail_customers
    WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
)
SELECT extract_date, count(*) FILTER (WHERE change_type = 'new') AS nouveaux,
       count(*) FILTER (WHERE change_type = 'changed') AS modifies,
       count(*) FILTER (WHERE change_type = 'unchanged') AS inchanges,
       count(*) AS total
FROM l GROUP BY extract_date
