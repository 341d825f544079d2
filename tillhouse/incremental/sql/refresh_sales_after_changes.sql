SELECT strftime(order_ts, '%Y%m')::INT AS month_key, status AS order_status, count(*) AS row_count,
       count(DISTINCT order_id) AS orders_count,
       coalesce(sum(quantity * order_items.unit_price::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM order_items JOIN changed_orders USING (order_id) LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
