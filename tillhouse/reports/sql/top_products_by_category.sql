WITH sales AS (
    SELECT strftime(order_ts, '%Y%m')::INT AS month_key, category, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
    FROM order_lines LEFT JOIN product_traits USING (product_id)
    WHERE order_ts IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_key, category,
       row_number() OVER (PARTITION BY month_key, category ORDER BY revenue DESC, product_id)::INT AS sales_rank,
       product_id, units_sold, revenue
FROM sales
QUALIFY sales_rank <= 10
