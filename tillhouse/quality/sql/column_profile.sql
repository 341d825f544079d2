WITH fields (table_name, column_name, column_type) AS (
    SELECT 'shop_customers', column_name, column_type FROM (DESCRIBE shop_customers)
    UNION ALL SELECT 'shop_suppliers', column_name, column_type FROM (DESCRIBE shop_suppliers)
    UNION ALL SELECT 'shop_products', column_name, column_type FROM (DESCRIBE shop_products)
    UNION ALL SELECT 'shop_orders', column_name, column_type FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE order_items)
    UNION ALL SELECT 'payments', column_name, column_type FROM (DESCRIBE payments)
    UNION ALL SELECT 'shipments', column_name, column_type FROM (DESCRIBE shipments)
    UNION ALL SELECT 'web_events', column_name, column_type FROM (DESCRIBE web_events)
),
cells (table_name, column_name, value) AS (
    SELECT 'shop_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_suppliers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_suppliers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'shipments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'web_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_events) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM fields LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
