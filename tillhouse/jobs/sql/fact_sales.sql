SELECT order_item_id, order_id, customer_id, product_id, supplier_id, strftime(order_ts, '%Y%m%d')::INT AS date_key,
       order_ts, quantity, unit_price, line_total::DECIMAL(23, 2) AS line_total, status AS order_status, currency
FROM sales_rows
