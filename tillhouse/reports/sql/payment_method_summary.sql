SELECT strftime(payment_ts, '%Y%m')::INT AS month_key, payment_method, currency, count(*) AS attempts,
       count(*) FILTER (payment_status = 'FAILED') / count(*) AS failure_rate,
       coalesce(sum(amount) FILTER (payment_status = 'SUCCESS'), 0) AS amount_taken,
       coalesce(sum(amount) FILTER (payment_status = 'REFUNDED'), 0) AS amount_refunded
FROM silver_payments
WHERE isfinite(amount)
GROUP BY ALL
