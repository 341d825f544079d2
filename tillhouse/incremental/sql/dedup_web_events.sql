SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM silver_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts, event_type NULLS FIRST, customer_id, order_id NULLS FIRST, product_id, device NULLS FIRST,
             session_id NULLS FIRST
) = 1
