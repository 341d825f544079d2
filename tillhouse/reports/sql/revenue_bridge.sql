WITH spending AS (
    SELECT customer_id, date_trunc('month', order_ts) AS month, coalesce(sum(revenue), 0) AS revenue
    FROM silver_orders
    LEFT JOIN (SELECT order_id, sum(line_total) AS revenue FROM order_lines GROUP BY order_id) USING (order_id)
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT customer_id, month, this.revenue AS revenue, earlier.revenue AS revenue_before,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM spending this
    FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM spending) earlier USING (customer_id, month)
)
SELECT strftime(month, '%Y%m')::INT AS month_key,
       CASE WHEN is_first THEN 'new'
            WHEN revenue_before IS NULL THEN 'returned'
            WHEN revenue IS NULL THEN 'lapsed'
            WHEN revenue < revenue_before THEN 'spent_less'
            ELSE 'spent_more'
       END AS movement,
       count(*) AS buyers,
       sum(coalesce(revenue, 0) - coalesce(revenue_before, 0))::DECIMAL(38, 2) AS revenue_change
FROM compared
WHERE month <= (SELECT max(month) FROM spending)
GROUP BY ALL
