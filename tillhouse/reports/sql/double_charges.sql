WITH charges AS (
    SELECT order_id, payment_id, payment_ts, amount
    FROM silver_payments
    WHERE payment_status = 'SUCCESS' AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_id ORDER BY payment_ts, amount) = 1
)
SELECT *, lag(payment_id) OVER same_charge AS previous_payment_id, lag(payment_ts) OVER same_charge AS previous_ts
FROM charges
WINDOW same_charge AS (PARTITION BY order_id, amount ORDER BY payment_ts, payment_id)
QUALIFY payment_ts <= previous_ts + INTERVAL 600 SECONDS
