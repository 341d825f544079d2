SELECT category, (5 * floor((1 - unit_price::DOUBLE / price::DOUBLE) * 20 + 0.5))::BIGINT AS discount_percent,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(quantity * (price - unit_price)::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS revenue_given_up
FROM order_lines
LEFT JOIN (SELECT *, if(list_price > 0, list_price, NULL) AS price FROM product_traits) USING (product_id)
GROUP BY ALL
