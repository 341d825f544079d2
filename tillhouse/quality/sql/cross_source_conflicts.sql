WITH records (dataset, record_id, order_id, customer_id, record_ts, currency, delivered_ts) AS (
    SELECT 'payments', payment_id, order_id, customer_id, payment_ts, currency, NULL FROM silver_payments
    UNION ALL
    SELECT 'shipments', shipment_id, order_id, customer_id, shipped_ts, NULL, delivered_ts FROM silver_shipments
),
checked AS (
    SELECT dataset, record_id, r.order_id, unnest([
        if(o.order_id IS NULL, 'no_order', NULL),
        if(r.customer_id <> o.customer_id, 'other_customer', NULL),
        if(record_ts < order_ts, 'before_order', NULL),
        if(nullif(r.currency, '') <> nullif(o.currency, ''), 'other_currency', NULL),
        if(delivered_ts < record_ts, 'delivered_before_shipped', NULL)
    ]) AS conflict
    FROM records r LEFT JOIN silver_orders o ON r.order_id = o.order_id
)
SELECT *, count(*) AS row_count FROM checked WHERE conflict IS NOT NULL GROUP BY ALL
