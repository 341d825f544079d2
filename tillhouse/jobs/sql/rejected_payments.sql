SELECT * FROM clean_payments EXCEPT ALL SELECT * FROM silver_payments
