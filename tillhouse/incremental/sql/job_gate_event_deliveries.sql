WITH valid AS (
    SELECT landed_on, row_number() OVER (PARTITION BY event_id ORDER BY landed_on) > 1 AS is_repeated,
           landed_on - event_ts::DATE > 3 AS is_late, product_id NOT IN (SELECT product_id FROM shop_products) AS is_orphan
    FROM landed_events
),
counts AS (
    SELECT landed_on, raw_rows, raw_rows - count(is_repeated) AS invalid_rows,
           count(*) FILTER (is_repeated) AS repeated_rows, count(*) FILTER (is_late) AS late_rows,
           count(*) FILTER (is_orphan) AS orphan_rows
    FROM (SELECT landed_on, count(*) AS raw_rows FROM web_events GROUP BY ALL) LEFT JOIN valid USING (landed_on)
    GROUP BY landed_on, raw_rows
)
SELECT *, 20 * invalid_rows <= raw_rows AND 50 * greatest(repeated_rows, late_rows, orphan_rows) <= raw_rows AS published,
       if(published, raw_rows - invalid_rows, 0) AS silver_rows
FROM counts
