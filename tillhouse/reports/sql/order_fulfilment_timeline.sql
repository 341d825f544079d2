WITH times AS (
    SELECT order_id, order_ts,
           (SELECT min(payment_ts) FROM silver_payments p WHERE p.order_id = o.order_id AND payment_status = 'SUCCESS')
               AS paid_ts,
           (SELECT min(shipped_ts) FROM silver_shipments s WHERE s.order_id = o.order_id) AS shipped_ts,
           (SELECT max(delivered_ts) FROM silver_shipments s WHERE s.order_id = o.order_id) AS delivered_ts,
           (SELECT count(DISTINCT shipment_id) FROM silver_shipments s WHERE s.order_id = o.order_id) AS parcels
    FROM silver_orders o
)
SELECT *, CASE WHEN delivered_ts IS NOT NULL THEN 'delivered'
               WHEN shipped_ts IS NOT NULL THEN 'shipped'
               WHEN paid_ts IS NOT NULL THEN 'paid'
               ELSE 'ordered' END AS stage
FROM times
