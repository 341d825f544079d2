SELECT session_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT event_id) AS events_count,
       count(DISTINCT product_id) AS products_count, count(DISTINCT customer_id) AS customers_count,
       first(product_id ORDER BY event_ts, product_id) AS entry_product_id,
       count(*) FILTER (event_code = 'PURCHASE') > 0 AS purchased
FROM landed_events
WHERE session_id IS NOT NULL
GROUP BY session_id
