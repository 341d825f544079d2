WITH buyers AS (
    SELECT customer_id, (max(max(order_ts::DATE)) OVER () - max(order_ts::DATE))::INT AS recency_days,
           count(DISTINCT order_id) AS orders_count,
           coalesce(sum(quantity * unit_price::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS revenue
    FROM silver_orders LEFT JOIN order_items USING (order_id)
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
