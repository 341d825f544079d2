SELECT *, false AS is_inferred FROM silver_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, full_name DESC, email DESC, country DESC, city DESC, created_at DESC
) = 1
UNION ALL BY NAME
SELECT customer_id, min(seen_at) AS created_at, true AS is_inferred
FROM (
    SELECT customer_id, order_ts AS seen_at FROM silver_orders
    UNION ALL SELECT customer_id, payment_ts FROM silver_payments
    UNION ALL SELECT customer_id, shipped_ts FROM silver_shipments
    UNION ALL SELECT customer_id, event_ts FROM silver_events
)
ANTI JOIN silver_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
