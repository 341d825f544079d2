WITH purchases AS (
    SELECT DISTINCT event_id, customer_id, product_id, event_ts AS purchase_ts
    FROM landed_events
    WHERE event_code = 'PURCHASE'
)
SELECT p.*, v.event_id AS view_event_id, v.event_ts AS view_ts
FROM purchases p
LEFT JOIN (SELECT * FROM landed_events WHERE event_code = 'PRODUCT_VIEW') v
       ON v.customer_id = p.customer_id AND v.product_id = p.product_id
      AND v.event_ts BETWEEN purchase_ts - INTERVAL 168 HOURS AND purchase_ts
QUALIFY row_number() OVER (
    PARTITION BY p.event_id, p.customer_id, p.product_id, purchase_ts ORDER BY v.event_ts DESC, v.event_id DESC
) = 1
