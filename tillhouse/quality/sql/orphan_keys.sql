WITH foreign_keys (table_name, column_name) AS (
    SELECT 'shop_products', 'supplier_id'
    UNION ALL SELECT 'shop_orders', 'customer_id'
    UNION ALL SELECT 'order_items', unnest(['order_id', 'product_id'])
    UNION ALL SELECT 'payments', unnest(['order_id', 'customer_id'])
    UNION ALL SELECT 'shipments', unnest(['order_id', 'customer_id'])
    UNION ALL SELECT 'web_events', unnest(['customer_id', 'order_id', 'product_id'])
),
uses (table_name, column_name, value) AS (
    SELECT 'shop_products', 'supplier_id', supplier_id FROM shop_products
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM payments
    UNION ALL SELECT 'payments', 'customer_id', customer_id FROM payments
    UNION ALL SELECT 'shipments', 'order_id', order_id FROM shipments
    UNION ALL SELECT 'shipments', 'customer_id', customer_id FROM shipments
    UNION ALL SELECT 'web_events', 'customer_id', customer_id FROM web_events
    UNION ALL SELECT 'web_events', 'order_id', order_id FROM web_events
    UNION ALL SELECT 'web_events', 'product_id', product_id FROM web_events
),
parents (column_name, value, known) AS (
    SELECT 'supplier_id', supplier_id, true FROM shop_suppliers
    UNION SELECT 'customer_id', customer_id, true FROM shop_customers
    UNION SELECT 'order_id', order_id, true FROM shop_orders
    UNION SELECT 'product_id', product_id, true FROM shop_products
)
SELECT table_name, column_name, count(uses.table_name) AS row_count, row_count - count(value) AS null_rows,
       count(value) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (known IS NULL) AS orphan_values
FROM foreign_keys LEFT JOIN uses USING (table_name, column_name) LEFT JOIN parents USING (column_name, value)
GROUP BY table_name, column_name
