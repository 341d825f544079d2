WITH states AS (
    SELECT customer_id, changed_at, if(op = 'D', NULL, [full_name, email, country, city]) AS details
    FROM clean_customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current,
       details[1] AS full_name, details[2] AS email, details[3] AS country, details[4] AS city
FROM turns
QUALIFY details IS NOT NULL
