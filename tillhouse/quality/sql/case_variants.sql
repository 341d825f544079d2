WITH cells (table_name, column_name, spelling) AS (
    SELECT 'shop_customers', 'country', country FROM silver_customers
    UNION ALL SELECT 'shop_customers', 'city', city FROM silver_customers
    UNION ALL SELECT 'shop_products', 'category', category FROM silver_products
    UNION ALL SELECT 'web_events', 'event_type', event_type FROM clean_events
    UNION ALL SELECT 'web_events', 'device', device FROM clean_events
),
spellings AS (
    SELECT *, count(*) AS uses FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, upper(replace(spelling, 'ß', 'SS')) AS label, count(*) AS spellings,
       sum(uses)::BIGINT AS row_count, first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
       (sum(uses) - max(uses))::BIGINT AS other_rows
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
