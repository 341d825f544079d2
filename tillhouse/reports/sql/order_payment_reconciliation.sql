WITH due AS (
    SELECT order_id, coalesce(sum(quantity * unit_price::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS amount_due
    FROM silver_orders LEFT JOIN order_items USING (order_id)
    GROUP BY order_id
),
takings AS (
    SELECT order_id, payment_id, max(amount) AS amount
    FROM silver_payments
    WHERE payment_status = 'SUCCESS' AND isfinite(amount)
    GROUP BY ALL
),
compared AS (
    SELECT order_id, amount_due, count(payment_id) AS payments_count, coalesce(sum(amount), 0) AS amount_paid
    FROM due FULL JOIN takings USING (order_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN amount_due IS NULL THEN 'no_order'
               WHEN abs(amount_paid - amount_due::DOUBLE) < 0.005 THEN 'settled'
               WHEN payments_count = 0 THEN 'unpaid'
               WHEN amount_paid < amount_due::DOUBLE THEN 'underpaid'
               ELSE 'overpaid' END AS outcome
FROM compared
