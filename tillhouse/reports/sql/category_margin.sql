SELECT year(order_ts)::INT AS year, quarter(order_ts)::INT AS quarter, category,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(quantity * (unit_price - unit_cost)::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS margin,
       count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
FROM order_lines LEFT JOIN product_traits USING (product_id)
WHERE order_ts IS NOT NULL
GROUP BY ALL
