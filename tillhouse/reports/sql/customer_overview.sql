SELECT customer_id,
       (SELECT count(*) FROM silver_orders t WHERE t.customer_id = c.customer_id) AS orders_count,
       (SELECT max(order_ts) FROM silver_orders t WHERE t.customer_id = c.customer_id) AS last_order_ts,
       (SELECT coalesce(sum(line_total), 0) FROM order_lines t WHERE t.customer_id = c.customer_id) AS revenue,
       (SELECT count(DISTINCT payment_id) FROM silver_payments t WHERE t.customer_id = c.customer_id) AS payments_count,
       (SELECT count(DISTINCT shipment_id) FROM silver_shipments t WHERE t.customer_id = c.customer_id)
           AS shipments_count,
       (SELECT count(DISTINCT event_id) FROM silver_events t WHERE t.customer_id = c.customer_id) AS events_count,
       (SELECT max(event_ts) FROM silver_events t WHERE t.customer_id = c.customer_id) AS last_event_ts
FROM (SELECT DISTINCT customer_id FROM silver_customers) c
