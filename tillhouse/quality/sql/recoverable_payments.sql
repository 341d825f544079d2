SELECT p.* REPLACE (o.customer_id AS customer_id)
FROM clean_payments p JOIN silver_orders o USING (order_id)
WHERE p.customer_id IS NULL AND o.customer_id IS NOT NULL
  AND payment_id IS NOT NULL AND payment_ts IS NOT NULL AND (amount > 0 OR isnan(amount))
