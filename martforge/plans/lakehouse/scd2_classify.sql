-- The latest customer extract classified against the dimension built from the earlier ones.
WITH l AS (
    SELECT client_id, extract_date,
           CASE WHEN lag(extract_date) OVER w IS NULL THEN 'new'
                WHEN email IS DISTINCT FROM lag(email) OVER w
                  OR ville IS DISTINCT FROM lag(ville) OVER w
                  OR segment IS DISTINCT FROM lag(segment) OVER w THEN 'changed'
                ELSE 'unchanged' END AS change_type
    FROM retail_customers
    WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)
)
SELECT client_id, change_type FROM l
WHERE extract_date = (SELECT max(extract_date) FROM retail_customers)
