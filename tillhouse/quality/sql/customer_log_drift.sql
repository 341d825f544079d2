WITH extracted AS (
    SELECT * FROM silver_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC, email DESC, country DESC, city DESC
    ) = 1
),
logged AS (
    SELECT * FROM clean_customer_changes
    WHERE changed_at <= (SELECT max(updated_at) FROM silver_customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
),
compared AS (
    SELECT customer_id, change_id,
           concat_ws(',', if(e.full_name IS DISTINCT FROM l.full_name, 'full_name', NULL),
                          if(e.email IS DISTINCT FROM l.email, 'email', NULL),
                          if(e.country IS DISTINCT FROM l.country, 'country', NULL),
                          if(e.city IS DISTINCT FROM l.city, 'city', NULL)) AS differing_columns
    FROM extracted e JOIN logged l USING (customer_id)
    WHERE op <> 'D'
)
SELECT customer_id, 'other_details' AS drift, differing_columns, change_id AS last_change_id
FROM compared WHERE differing_columns <> ''
UNION ALL
SELECT customer_id, 'not_in_log', NULL, NULL FROM extracted ANTI JOIN logged USING (customer_id)
UNION ALL
SELECT customer_id, 'deleted_in_log', NULL, change_id FROM logged SEMI JOIN extracted USING (customer_id) WHERE op = 'D'
UNION ALL
SELECT customer_id, 'not_in_extract', NULL, change_id FROM logged ANTI JOIN extracted USING (customer_id)
WHERE op <> 'D'
