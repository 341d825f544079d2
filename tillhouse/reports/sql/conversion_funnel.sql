WITH viewed AS (
    SELECT session_id, min(upper(replace(device, 'ß', 'SS'))) AS device,
           min(event_ts) FILTER (event_code = 'PRODUCT_VIEW') AS view_ts
    FROM landed_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
),
carted AS (
    SELECT *, (SELECT min(event_ts) FROM landed_events e
               WHERE e.session_id = s.session_id AND event_code = 'ADD_TO_CART' AND event_ts >= view_ts) AS cart_ts
    FROM viewed s
),
checked_out AS (
    SELECT *, (SELECT min(event_ts) FROM landed_events e
               WHERE e.session_id = s.session_id AND event_code = 'CHECKOUT' AND event_ts >= cart_ts) AS checkout_ts
    FROM carted s
),
purchased AS (
    SELECT *, (SELECT min(event_ts) FROM landed_events e
               WHERE e.session_id = s.session_id AND event_code = 'PURCHASE' AND event_ts >= checkout_ts) AS purchase_ts
    FROM checked_out s
)
SELECT device, count(*) AS sessions, count(view_ts) AS viewed, count(cart_ts) AS carted,
       count(checkout_ts) AS checked_out, count(purchase_ts) AS purchased
FROM purchased
GROUP BY device
