WITH versions AS (
    SELECT customer_id, updated_at,
           upper(replace(country, 'ß', 'SS')) AS country, upper(replace(city, 'ß', 'SS')) AS city
    FROM silver_customers
),
places AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, country, city) = 1
)
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS geo_level,
       country, city, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders_count,
       coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
FROM order_lines LEFT JOIN places USING (customer_id)
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
