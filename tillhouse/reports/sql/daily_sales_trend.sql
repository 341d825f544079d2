WITH days AS (
    SELECT currency, order_ts::DATE AS sales_date, count(DISTINCT order_id) AS orders_count,
           coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
    FROM order_lines
    WHERE order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY currency ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY currency ORDER BY sales_date) AS revenue_to_date
FROM days
