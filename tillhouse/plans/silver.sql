-- The cleaned, valid rows of each raw extract, in DuckDB SQL. All times are UTC without a zone.
-- DuckDB upper-cases one letter at a time, so 'ß' is spelled out first, as Unicode has it.
WITH iso_time AS (
    SELECT '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d)?)?' AS pattern
),
silver_customers AS (
    SELECT customer_id, trim(full_name, ' ') AS full_name, trim(email, ' ') AS email,
           trim(country, ' ') AS country, trim(city, ' ') AS city,
           timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
    FROM shop_customers
),
silver_suppliers AS (
    SELECT supplier_id, trim(supplier_name, ' ') AS supplier_name, trim(country, ' ') AS country,
           timezone('UTC', created_at) AS created_at
    FROM shop_suppliers
),
silver_products AS (
    SELECT product_id, supplier_id, trim(sku, ' ') AS sku, trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category, unit_price, unit_cost, active
    FROM shop_products
),
silver_orders AS (
    SELECT order_id, customer_id, timezone('UTC', order_ts) AS order_ts,
           upper(replace(trim(status, ' '), 'ß', 'SS')) AS status,
           upper(replace(trim(currency, ' '), 'ß', 'SS')) AS currency
    FROM shop_orders
),
clean_payments AS (
    SELECT nullif(payment_id, '') AS payment_id, order_id, customer_id,
           CASE WHEN regexp_full_match(trim(payment_ts, ' '), (SELECT pattern FROM iso_time)) THEN
               timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(payment_ts, ' '),
                   '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z') AS TIMESTAMPTZ))
           END AS payment_ts,
           amount,
           upper(replace(trim(nullif(currency, ''), ' '), 'ß', 'SS')) AS currency,
           upper(replace(trim(nullif(payment_method, ''), ' '), 'ß', 'SS')) AS payment_method,
           upper(replace(trim(nullif(payment_status, ''), ' '), 'ß', 'SS')) AS payment_status,
           nullif(transaction_ref, '') AS transaction_ref
    FROM payments
),
silver_payments AS (
    SELECT * FROM clean_payments
    WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND payment_ts IS NOT NULL
      AND (amount > 0 OR isnan(amount))
),
clean_shipments AS (
    SELECT nullif(shipment_id, '') AS shipment_id, order_id, customer_id,
           upper(replace(trim(nullif(carrier, ''), ' '), 'ß', 'SS')) AS carrier,
           nullif(tracking_number, '') AS tracking_number,
           CASE WHEN regexp_full_match(trim(shipped_ts, ' '), (SELECT pattern FROM iso_time)) THEN
               timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(shipped_ts, ' '),
                   '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z') AS TIMESTAMPTZ))
           END AS shipped_ts,
           CASE WHEN regexp_full_match(trim(delivered_ts, ' '), (SELECT pattern FROM iso_time)) THEN
               timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(delivered_ts, ' '),
                   '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z') AS TIMESTAMPTZ))
           END AS delivered_ts,
           upper(replace(trim(nullif(shipment_status, ''), ' '), 'ß', 'SS')) AS shipment_status
    FROM shipments
),
silver_shipments AS (
    SELECT * FROM clean_shipments
    WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND shipped_ts IS NOT NULL
),
clean_events AS (
    SELECT event_id,
           CASE WHEN regexp_full_match(trim(event_ts, ' '), (SELECT pattern FROM iso_time)) THEN
               timezone('UTC', try_cast(regexp_replace(regexp_replace(trim(event_ts, ' '),
                   '^.{10}$', '\0 00:00:00'), '^.{19}[.0-9]*$', '\0Z') AS TIMESTAMPTZ))
           END AS event_ts,
           trim(event_type, ' ') AS event_type, customer_id, order_id, product_id,
           trim(device, ' ') AS device, session_id, landed_on
    FROM web_events
),
landed_events AS (
    SELECT *, upper(replace(event_type, 'ß', 'SS')) AS event_code FROM clean_events
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
),
silver_events AS (
    SELECT * EXCLUDE (landed_on, event_code) FROM landed_events
),
clean_customer_changes AS (
    SELECT DISTINCT change_id, op, timezone('UTC', changed_at) AS changed_at, customer_id,
           trim(full_name, ' ') AS full_name, trim(email, ' ') AS email, trim(country, ' ') AS country,
           trim(city, ' ') AS city, timezone('UTC', created_at) AS created_at
    FROM customer_changes
),
changed_orders AS (
    SELECT order_id, customer_id, timezone('UTC', order_ts) AS order_ts,
           upper(replace(trim(status, ' '), 'ß', 'SS')) AS status,
           upper(replace(trim(currency, ' '), 'ß', 'SS')) AS currency,
           change_id AS last_change_id
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND op <> 'D'
    UNION ALL
    SELECT *, NULL FROM silver_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
),
payment_line_fields AS (
    SELECT file_id, line_no,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS found,
           len(found) <> 9 AS malformed,
           CASE WHEN NOT malformed THEN found END AS fields
    FROM payment_file_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
payment_records AS (
    SELECT file_id, line_no, fields[1] AS payment_id,
           try_cast(regexp_extract(fields[2], '^ *[+-]?\d+ *$') AS BIGINT) AS order_id,
           try_cast(regexp_extract(fields[3], '^ *[+-]?\d+ *$') AS BIGINT) AS customer_id,
           fields[4] AS payment_ts, try_cast(fields[5] AS DOUBLE) AS amount, fields[6] AS currency,
           fields[7] AS payment_method, fields[8] AS payment_status, fields[9] AS transaction_ref, malformed
    FROM payment_line_fields
),
order_lines AS (
    SELECT *, quantity * unit_price::DECIMAL(23, 2) AS line_total FROM order_items JOIN silver_orders USING (order_id)
),
sales_rows AS (
    SELECT order_lines.*, supplier_id FROM order_lines LEFT JOIN silver_products USING (product_id)
),
product_traits AS (
    SELECT product_id, min(upper(replace(category, 'ß', 'SS'))) AS category, min(unit_cost) AS unit_cost,
           min(unit_price) AS list_price, min(supplier_id) AS supplier_id
    FROM silver_products
    GROUP BY product_id
),
active_dates AS (
    SELECT order_ts::DATE AS date FROM silver_orders WHERE order_ts IS NOT NULL
    UNION SELECT payment_ts::DATE FROM silver_payments
    UNION SELECT shipped_ts::DATE FROM silver_shipments
    UNION SELECT event_ts::DATE FROM silver_events
),
gold_sizes (table_name, row_count, first_date, last_date) AS (
    SELECT 'dim_date', count(*), min(date), max(date) FROM active_dates
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL, NULL FROM silver_customers
    UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_id), NULL, NULL FROM silver_suppliers
    UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL, NULL FROM silver_products
    UNION ALL SELECT 'fact_sales', count(*), min(order_ts), max(order_ts) FROM sales_rows
    UNION ALL SELECT 'fact_payments', count(*), min(payment_ts), max(payment_ts) FROM silver_payments
    UNION ALL SELECT 'fact_shipments', count(*), min(shipped_ts), max(shipped_ts) FROM silver_shipments
    UNION ALL SELECT 'fact_events', count(*), min(event_ts), max(event_ts) FROM silver_events
),
file_verdicts (dataset, raw_rows, valid_rows) AS (
    SELECT 'payments', count(*), (SELECT count(*) FROM silver_payments) FROM payments
    UNION ALL SELECT 'shipments', count(*), (SELECT count(*) FROM silver_shipments) FROM shipments
    UNION ALL SELECT 'web_events', count(*), (SELECT count(*) FROM silver_events) FROM web_events
),
database_sizes (dataset, raw_rows) AS (
    SELECT 'customers', count(*) FROM shop_customers
    UNION ALL SELECT 'suppliers', count(*) FROM shop_suppliers
    UNION ALL SELECT 'products', count(*) FROM shop_products
    UNION ALL SELECT 'orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
)
