WITH erased AS (
    SELECT customer_id FROM customer_changes GROUP BY customer_id HAVING arg_max_null(op, change_id) = 'D'
),
stored (zone, dataset, customer_ids) AS (
    SELECT 'landing', 'payments', list(customer_id) FROM payments
    UNION ALL SELECT 'landing', 'shipments', list(customer_id) FROM shipments
    UNION ALL SELECT 'landing', 'web_events', list(customer_id) FROM web_events
    UNION ALL SELECT 'rejected', 'payments', list(customer_id)
        FROM (SELECT customer_id FROM payments EXCEPT ALL SELECT customer_id FROM silver_payments)
    UNION ALL SELECT 'rejected', 'shipments', list(customer_id)
        FROM (SELECT customer_id FROM shipments EXCEPT ALL SELECT customer_id FROM silver_shipments)
    UNION ALL SELECT 'rejected', 'web_events', list(customer_id)
        FROM (SELECT customer_id FROM web_events EXCEPT ALL SELECT customer_id FROM silver_events)
    UNION ALL SELECT 'silver', 'payments', list(customer_id) FROM silver_payments
    UNION ALL SELECT 'silver', 'shipments', list(customer_id) FROM silver_shipments
    UNION ALL SELECT 'silver', 'web_events', list(customer_id) FROM silver_events
    UNION ALL SELECT 'silver', 'customers', list(customer_id) FROM silver_customers
    UNION ALL SELECT 'silver', 'orders', list(customer_id) FROM silver_orders
    UNION ALL SELECT 'gold', 'dim_customer', list_distinct(list(customer_id)) FROM silver_customers
    UNION ALL SELECT 'gold', 'fact_sales', list(customer_id) FROM sales_rows
    UNION ALL SELECT 'gold', 'fact_payments', list(customer_id) FROM silver_payments
    UNION ALL SELECT 'gold', 'fact_shipments', list(customer_id) FROM silver_shipments
    UNION ALL SELECT 'gold', 'fact_events', list(customer_id) FROM silver_events
),
matched AS (
    SELECT zone, dataset, count(*) AS matches
    FROM (SELECT zone, dataset, unnest(customer_ids) AS customer_id FROM stored) JOIN erased USING (customer_id)
    GROUP BY zone, dataset
)
SELECT zone, dataset,
       CASE WHEN dataset IN ('customers', 'dim_customer', 'web_events', 'fact_events')
            THEN coalesce(matches, 0) ELSE 0 END AS rows_deleted,
       coalesce(matches, 0) - rows_deleted AS rows_masked,
       coalesce(len(customer_ids), 0) - rows_deleted AS rows_after
FROM stored LEFT JOIN matched USING (zone, dataset)
