WITH visits AS (
    SELECT customer_id, order_ts, min(order_ts) OVER (PARTITION BY customer_id) AS first_ts
    FROM silver_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
),
active AS (
    SELECT strftime(first_ts, '%Y%m')::INT AS cohort_month,
           date_diff('month', first_ts, order_ts)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM visits
    GROUP BY ALL
)
SELECT a.*, s.active_customers AS cohort_size, a.active_customers / s.active_customers AS retention
FROM active a JOIN active s ON s.cohort_month = a.cohort_month AND s.months_since = 0
