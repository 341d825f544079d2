WITH ids (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'shop_customers', customer_id::VARCHAR, count(*), count(DISTINCT t) FROM shop_customers t GROUP BY 2
    UNION ALL
    SELECT 'shop_suppliers', supplier_id::VARCHAR, count(*), count(DISTINCT t) FROM shop_suppliers t GROUP BY 2
    UNION ALL
    SELECT 'shop_products', product_id::VARCHAR, count(*), count(DISTINCT t) FROM shop_products t GROUP BY 2
    UNION ALL
    SELECT 'payments', payment_id, count(*), count(DISTINCT t) FROM payments t GROUP BY 2
    UNION ALL
    SELECT 'shipments', shipment_id, count(*), count(DISTINCT t) FROM shipments t GROUP BY 2
    UNION ALL
    SELECT 'web_events', event_id, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (landed_on) FROM web_events) t GROUP BY 2
)
SELECT * FROM ids WHERE key_value IS NOT NULL AND row_count > 1
