-- Latest extract row per customer, kept when the e-mail is valid; surname upper-cased, first name capitalised.
WITH latest AS (
    SELECT * FROM retail_customers
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY extract_date DESC) = 1
)
SELECT client_id, upper(nom) AS nom,
       array_to_string(list_transform(regexp_extract_all(prenom, '\s+|\S+\s*'),
                                      lambda w: upper(w[1]) || lower(w[2:])), '') AS prenom,
       email, ville, segment, date_inscription, created_at, updated_at
FROM latest
WHERE regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?$')
