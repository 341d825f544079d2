WITH homes AS (
    SELECT order_id, if(op = 'D', NULL, upper(replace(country, 'ß', 'SS'))) AS country
    FROM silver_orders JOIN clean_customer_changes USING (customer_id)
    WHERE changed_at <= order_ts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT strftime(order_ts, '%Y%m')::INT AS month_key, country, count(DISTINCT order_id) AS orders_count,
       coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
FROM order_lines LEFT JOIN homes USING (order_id)
WHERE order_ts IS NOT NULL
GROUP BY ALL
