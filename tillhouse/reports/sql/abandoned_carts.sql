WITH additions AS (
    SELECT DISTINCT customer_id, product_id, event_ts FROM landed_events WHERE event_code = 'ADD_TO_CART'
),
judged AS (
    SELECT product_id, NOT EXISTS (
        SELECT 1 FROM landed_events p
        WHERE event_code = 'PURCHASE' AND p.customer_id = a.customer_id AND p.product_id = a.product_id
          AND p.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 24 HOURS
    ) AS is_abandoned
    FROM additions a
)
SELECT product_id, count(*) AS cart_additions, count(*) FILTER (is_abandoned) AS abandoned,
       abandoned / cart_additions AS abandon_rate
FROM judged
GROUP BY product_id
