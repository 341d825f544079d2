WITH sales AS (
    SELECT product_id, coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
    FROM order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS cumulative_revenue
    FROM sales
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT *, CASE WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
               WHEN (cumulative_revenue - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
