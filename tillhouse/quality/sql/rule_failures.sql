WITH rules (dataset, column_name) AS (
    SELECT 'payments', unnest(['payment_id', 'order_id', 'customer_id', 'payment_ts', 'amount'])
    UNION ALL SELECT 'shipments', unnest(['shipment_id', 'order_id', 'customer_id', 'shipped_ts'])
    UNION ALL SELECT 'web_events', unnest(['event_id', 'customer_id', 'product_id', 'event_ts'])
),
verdicts (dataset, broken) AS (
    SELECT 'payments', [if(payment_id IS NULL, 'payment_id', NULL), if(order_id IS NULL, 'order_id', NULL),
                        if(customer_id IS NULL, 'customer_id', NULL), if(payment_ts IS NULL, 'payment_ts', NULL),
                        if(amount > 0, NULL, 'amount')]
    FROM clean_payments
    UNION ALL
    SELECT 'shipments', [if(shipment_id IS NULL, 'shipment_id', NULL), if(order_id IS NULL, 'order_id', NULL),
                         if(customer_id IS NULL, 'customer_id', NULL), if(shipped_ts IS NULL, 'shipped_ts', NULL)]
    FROM clean_shipments
    UNION ALL
    SELECT 'web_events', [if(event_id IS NULL, 'event_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
                          if(product_id IS NULL, 'product_id', NULL), if(event_ts IS NULL, 'event_ts', NULL)]
    FROM clean_events
)
SELECT dataset, column_name, count(broken) AS checked_rows,
       count(*) FILTER (list_contains(broken, column_name)) AS failed_rows,
       count(*) FILTER (list_contains(broken, column_name) AND list_count(broken) = 1) AS sole_failures
FROM rules LEFT JOIN verdicts USING (dataset)
GROUP BY dataset, column_name
