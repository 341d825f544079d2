SELECT year(order_ts)::INT AS year, month(order_ts)::INT AS month, sum(line_total)::DECIMAL(34, 2) AS total_revenue,
       sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_id) AS orders_count
FROM sales_rows
WHERE order_ts IS NOT NULL
GROUP BY ALL
ORDER BY year, month
