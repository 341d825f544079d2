SELECT *, strftime(payment_ts, '%Y%m%d')::INT AS date_key FROM silver_payments
